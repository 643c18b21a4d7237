"""Logistic regression propensity models for session conversion and 7-day user retention."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import hour_start, midnight
from clickloom.functions.events import SEGMENT, timed_user_events
from clickloom.plans.scratch import materialize
from clickloom.sessions.cutting import session_id

# MLlib collects all distinct source and device values in one process. Above this cardinality, use feature hashing.
_MAX_LEVELS = 2**18
_HISTORY_COLUMNS = ["earlier_sessions", "earlier_conversions"]
# Lookback windows, in days, for the retention model's features.
_LOOKBACK_DAYS = (7, 14, 28)


def _positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def predict_conversion(sessions: DataFrame, score_from: date) -> DataFrame:
    """Predict the conversion probability of each session from `score_from` on, using features known at its start.

    The model is logistic regression on first-touch device and source and the user's session history, fitted on
    the sessions before that date with an L2 penalty of half the squared weights. Sessions with identical features
    are aggregated into one weighted row, so each iteration processes far fewer rows than there are sessions. The
    probability is null unless the training data contains both classes.
    """
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("session_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = materialize(
        sessions.select(
            session_id(),
            "converted",
            # Prefix non-null values so that they cannot collide with the null placeholder.
            *(
                F.expr(f"coalesce(concat('=', {name}), 'none') AS {name}")
                for name in SEGMENT
            ),
            F.expr("ln(session_no) AS earlier_sessions"),
            F.log1p(F.count_if("converted").over(history_window)).alias(
                "earlier_conversions"
            ),
            (F.col("session_start") >= midnight(score_from)).alias("to_score"),
        )
    )
    train_df = materialize(
        features.filter("NOT to_score")
        .groupBy(*SEGMENT, *_HISTORY_COLUMNS, F.expr("double(converted) AS label"))
        .count()
    )
    cardinality_expr = " + ".join(f"approx_count_distinct({name})" for name in SEGMENT)
    num_sessions, num_classes, cardinality = train_df.selectExpr(
        "sum(count)", "count(DISTINCT label)", cardinality_expr
    ).first()
    scoring_df = features.filter("to_score")
    if num_classes < 2:
        return scoring_df.selectExpr(
            "session_id", "converted", "double(NULL) AS probability"
        )
    index_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in SEGMENT] for suffix in ("level", "indicators")
    )
    if cardinality <= _MAX_LEVELS:
        # The encoder drops the last index, which the indexer reserves for unseen values, so they encode as all zeros.
        indexer = StringIndexer(
            inputCols=list(SEGMENT), outputCols=index_cols, handleInvalid="keep"
        )
        encoders = [
            indexer,
            OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
        ]
    else:
        encoders = [
            FeatureHasher(
                inputCols=[name], outputCol=output_col, numFeatures=_MAX_LEVELS
            )
            for name, output_col in zip(SEGMENT, encoded_cols)
        ]
    model = Pipeline(
        stages=[
            *encoders,
            VectorAssembler(
                inputCols=encoded_cols + _HISTORY_COLUMNS, outputCol="features"
            ),
            # MLlib averages the loss, so the penalty is divided by the number of sessions.
            LogisticRegression(
                weightCol="count",
                regParam=1 / num_sessions,
                standardization=False,
                maxIter=1000,
                tol=1e-14,
            ),
        ]
    ).fit(train_df)
    return model.transform(scoring_df).select(
        "session_id", "converted", _positive_probability().alias("probability")
    )


def predict_return(
    events: DataFrame, as_of_date: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that each user seen before `as_of_date` returns within the horizon.

    The output also includes the actual outcome. To avoid leakage, the model is trained on a snapshot from one
    horizon earlier, whose labels are all known by `as_of_date`. If that snapshot contains only one class, the
    probability falls back to the smoothed base rate.
    """
    daily_activity = materialize(
        timed_user_events(events)
        .select("user_id", hour_start("event_timestamp").alias("hour"))
        .distinct()
        .groupBy("user_id", F.expr("CAST(hour AS DATE) AS day"))
        .agg(F.expr("count(*) AS hours"))
    )
    train_df = materialize(
        _build_activity_features(
            daily_activity, as_of_date - timedelta(horizon_days), horizon_days
        )
    )
    scoring_df = _build_activity_features(daily_activity, as_of_date, horizon_days)
    num_users, num_returned = train_df.selectExpr(
        "count(*)", "count_if(returned)"
    ).first()
    if 0 < num_returned < num_users:
        estimator = LogisticRegression(
            regParam=1e-3 + 1 / num_users, maxIter=30, tol=1e-4
        )
        model = estimator.fit(train_df.withColumn("label", F.expr("double(returned)")))
        scoring_df = model.transform(scoring_df)
        probability = _positive_probability()
    else:
        probability = F.lit((num_returned + 1) / (num_users + 2))
    return scoring_df.select(
        "user_id",
        "days_since_last",
        "returned",
        probability.alias("return_probability"),
    )


def _build_activity_features(
    daily_activity: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    feature_exprs = {
        f"days_{lookback}": f"count_if(age BETWEEN 1 AND {lookback})"
        for lookback in _LOOKBACK_DAYS
    }
    feature_exprs["active_hours"] = (
        f"sum(IF(age BETWEEN 1 AND {max(_LOOKBACK_DAYS)}, hours, 0))"
    )
    feature_exprs["tenure"] = f"least(max(age), {max(_LOOKBACK_DAYS)})"
    feature_exprs["absence"] = "min(IF(age > 0, age, NULL))"
    user_features = (
        daily_activity.withColumn("age", F.datediff(F.lit(as_of_date), "day"))
        .groupBy("user_id")
        .agg(
            F.expr(f"{feature_exprs['absence']} AS days_since_last"),
            F.expr(f"any(-age BETWEEN 0 AND {horizon_days - 1}) AS returned"),
            *(
                F.expr(f"log1p({expr}) AS {name}")
                for name, expr in feature_exprs.items()
            ),
        )
        .filter("days_since_last IS NOT NULL")
    )
    return (
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
        .transform(user_features)
        .drop(*feature_exprs)
    )
