"""Forecast each product's purchase count for the coming week."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import (
    PRODUCT_STEPS,
    deduplicate_events,
    event_date,
    product_events,
    step_counts,
)
from clickloom.plans.scratch import materialize

INPUT_COLUMNS = ("event_id", "product_id", "event_timestamp", "event_type")
_WEEK, _BASELINE_DAYS = 7, 28
_REG_PARAM = 1e-3
_SIGNALS = (
    "purchases",
    "add_to_carts",
    "product_views",
    "product_views + add_to_carts + purchases",
)


def forecast_demand(events: DataFrame, forecast_start: date) -> DataFrame:
    """Return actual, baseline and forecast purchases per product for the week beginning on `forecast_start`.

    Only products with earlier activity are included. `baseline_purchases` is the weekly mean over the last 28 days.
    `forecast_purchases` comes from a regression of log purchases on log views, cart additions and purchases over
    one-week and four-week lookback windows. Views are several times as frequent as purchases, which stabilizes the
    estimate for low-volume products. Training features and labels are built as of one week earlier, so no data from
    `forecast_start` onward leaks into the model. Falls back to the baseline if the labels are empty or constant.
    """
    timestamped_df = product_events(events).filter("event_timestamp IS NOT NULL")
    daily_df = (
        deduplicate_events(timestamped_df, *INPUT_COLUMNS[1:])
        .groupBy("product_id", event_date())
        .agg(*step_counts(PRODUCT_STEPS))
    )
    daily_df = materialize(daily_df)
    history_start = daily_df.agg(F.min("event_date")).first()[0] or forecast_start
    scoring_df = _build_features_as_of(daily_df, forecast_start, history_start)
    train_df = materialize(
        _build_features_as_of(
            daily_df, forecast_start - timedelta(days=_WEEK), history_start
        )
    )

    output_cols = ["product_id", "actual_purchases", "baseline_purchases"]
    if not train_df.selectExpr("min(actual_purchases) < max(actual_purchases)").first()[
        0
    ]:
        return scoring_df.selectExpr(
            *output_cols, "baseline_purchases AS forecast_purchases"
        )
    feature_cols = [name for name in train_df.columns if name not in output_cols]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LinearRegression(regParam=_REG_PARAM, solver="normal"),
        ]
    ).fit(train_df.withColumn("label", F.log1p("actual_purchases")))
    clipped_forecast_sql = (
        "expm1(least(greatest(prediction, 0), 40)) AS forecast_purchases"
    )
    return model.transform(scoring_df).selectExpr(*output_cols, clipped_forecast_sql)


def _build_features_as_of(
    daily_df: DataFrame, as_of_date: date, history_start: date
) -> DataFrame:
    """Build features for products seen before `as_of_date`, labelled with purchases in the week starting that day."""
    with_age_df = daily_df.withColumn(
        "age", F.datediff(F.lit(as_of_date), "event_date")
    )
    days_of_history = max((as_of_date - history_start).days, 1)

    def build_sum_sql(signal: str, min_age: int, max_age: int) -> str:
        return f"sum(IF(age BETWEEN {min_age} AND {max_age}, {signal}, 0))"

    weekly_rates = (
        f"{build_sum_sql(signal, 1, days)} * {_WEEK / min(days, days_of_history)}D"
        for signal in _SIGNALS
        for days in (_WEEK, _BASELINE_DAYS)
    )
    # Including each rate at two scales lets the linear model capture nonlinearity at low counts.
    features = (f"log1p({rate} / {scale})" for rate in weekly_rates for scale in (1, 8))
    features_df = with_age_df.groupBy("product_id").agg(
        F.expr("max(age) AS age"),
        F.expr(f"{build_sum_sql('purchases', 1 - _WEEK, 0)} AS actual_purchases"),
        F.expr(
            f"{build_sum_sql('purchases', 1, _BASELINE_DAYS)} / {_BASELINE_DAYS // _WEEK} AS baseline_purchases"
        ),
        *(
            F.expr(f"{feature} AS feature_{index}")
            for index, feature in enumerate(features)
        ),
    )
    return features_df.filter("age >= 1").drop("age")
