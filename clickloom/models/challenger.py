"""A challenger model that predicts purchase amount from list price, for comparison with the baseline model."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import midnight
from clickloom.functions.events import SEGMENT
from clickloom.ingest.hits import FALLBACK_PRICE
from clickloom.models import ridge
from clickloom.plans.running import run_concurrently
from clickloom.plans.scratch import materialize

_CONTEXT_COLUMNS = ["category", *SEGMENT, "day_part", "priced"]
# Feature hashing bounds the model size for high-cardinality context columns, such as one source per ad link.
_NUM_FEATURES = 256
_REG_PARAM = 0.05
# Clip price multipliers to these quantiles during training so refunds and bulk orders do not skew the fit.
_CLIP_QUANTILES = [0.05, 0.95]


def predict_from_price(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `challenger_prediction` to `df`: the list price times a multiplier learned from visit context features."""
    priced_df = train_df.filter("list_price > 0").withColumn(
        "multiple", F.expr("double(revenue) / list_price")
    )
    clip_bounds = priced_df.approxQuantile("multiple", _CLIP_QUANTILES, 0.001)
    if len(set(clip_bounds)) < 2:
        constant_multiplier = F.lit(clip_bounds[0] if clip_bounds else 1.0)
        return df.withColumn(
            "challenger_prediction", F.col("list_price") * constant_multiplier
        )
    lower_bound, upper_bound = clip_bounds

    def build_clip_sql(column: str) -> str:
        return f"least(greatest({column}, {lower_bound!r}D), {upper_bound!r}D)"

    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=_CONTEXT_COLUMNS,
                categoricalCols=["day_part"],
                outputCol="features",
                numFeatures=_NUM_FEATURES,
            ),
            LinearRegression(
                regParam=_REG_PARAM, standardization=False, solver="normal"
            ),
        ]
    ).fit(priced_df.withColumn("label", F.expr(build_clip_sql("multiple"))))
    return model.transform(df).selectExpr(
        *df.columns,
        f"list_price * {build_clip_sql('prediction')} AS challenger_prediction",
    )


def compare_with_baseline(
    purchases: DataFrame, products: DataFrame, test_start: date
) -> DataFrame:
    """Train both models on purchases before `test_start` and return predictions for those on or after that date."""
    features_df = materialize(
        purchases.join(
            products.select("product_id", "price"), "product_id", "left"
        ).select(
            "event_id",
            "product_id",
            "revenue",
            "category",
            *SEGMENT,
            F.expr("hour(event_timestamp) DIV 6 AS day_part"),
            F.expr("price IS NOT NULL AS priced"),
            F.expr(f"double(coalesce(price, {FALLBACK_PRICE})) AS list_price"),
            (F.col("event_timestamp") >= midnight(test_start)).alias("is_test"),
        )
    )
    train_df = features_df.filter("NOT is_test")
    test_df = features_df.filter("is_test").distinct()
    baseline_model, challenger_df = run_concurrently(
        features_df.sparkSession,
        lambda: ridge.fit(train_df),
        lambda: predict_from_price(train_df, test_df),
    )
    return baseline_model.predict(challenger_df).selectExpr(
        "event_id",
        "revenue",
        "predicted_revenue AS baseline_prediction",
        "challenger_prediction",
    )
