"""Training, prediction and evaluation queries over a shop's data directory. Job outputs go to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.events import deduplicate_events
from clickloom.models import (
    backtest,
    challenger,
    evaluation,
    factors,
    jobs,
    propensity,
    ridge,
    segments,
)
from clickloom.models.store import DEFAULT_MODEL_NAME, DEFAULT_VERSION, ModelStore
from clickloom.plans.scratch import scratch_path
from clickloom.sessions.cutting import timed_sessions
from clickloom.sources.shop import EVENTS, PRODUCTS

# Standard backtest dates: the frozen model's training cutoff and the start of the holdout period.
FROZEN_ON = date(2025, 3, 10)
HELD_OUT_FROM = date(2025, 3, 31)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, category and revenue of the purchases used to train the amount model."""
    return ridge.training_rows(EVENTS.read(spark, data_dir)).selectExpr(
        "product_id", "category", "double(revenue) AS revenue"
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount model's encoded training set."""
    return ridge.encode_features(ridge.training_rows(EVENTS.read(spark, data_dir)))


def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount model's fitted coefficients."""
    return ridge.fit(ridge.training_rows(EVENTS.read(spark, data_dir))).terms()


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual amount of each purchase."""
    train_df = ridge.training_rows(EVENTS.read(spark, data_dir))
    return _predict_purchases(ridge.fit(train_df), train_df)


def training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount model's training row count and in-sample R-squared."""
    _, report = ridge.fit_and_report(EVENTS.read(spark, data_dir))
    return report.select("training_rows", "r2")


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the report stored with the model."""
    return jobs.train(spark, EVENTS.path(data_dir), scratch_path(spark, "models")).table


def store_with_model(spark: SparkSession, data_dir: str) -> str:
    """Save a fitted amount model to a new store under the default name and version, and return the store's path."""
    path = scratch_path(spark, "models")
    train_df = ridge.training_rows(EVENTS.read(spark, data_dir))
    ModelStore(spark, path).save(
        ridge.fit(train_df), DEFAULT_MODEL_NAME, DEFAULT_VERSION, train_df
    )
    return path


def reloaded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each purchase's amount with a model that has been saved and reloaded."""
    model = ModelStore(spark, store_with_model(spark, data_dir)).load(
        DEFAULT_MODEL_NAME, DEFAULT_VERSION
    )
    return _predict_purchases(model, ridge.training_rows(EVENTS.read(spark, data_dir)))


def _predict_purchases(model: ridge.RidgeModel, purchases: DataFrame) -> DataFrame:
    return model.predict(
        deduplicate_events(purchases, "product_id", "category", "revenue")
    ).drop("known_category")


def catalog_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase amount of every catalog product with a stored model."""
    store_path = store_with_model(spark, data_dir)
    return jobs.score_catalog(
        spark, PRODUCTS.path(data_dir), store_path, scratch_path(spark, "scores")
    ).table


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the frozen and retrained versions of the amount model on the holdout purchases."""
    return jobs.compare_versions(
        spark,
        EVENTS.path(data_dir),
        scratch_path(spark, "models"),
        FROZEN_ON,
        HELD_OUT_FROM,
    ).table


def alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for six alpha values."""
    return jobs.tune(
        spark, EVENTS.path(data_dir), scratch_path(spark, "models"), version="tuned"
    ).table


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an amount model per source and device, and compare each with the global model."""
    return jobs.train_segments(
        spark, EVENTS.path(data_dir), scratch_path(spark, "segment-weights")
    ).table


def drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly error and category distribution for the frozen amount model."""
    return evaluation.monitor_drift(
        evaluation.dated_training_rows(EVENTS.read(spark, data_dir)), FROZEN_ON
    )


def challenger_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and price-aware challenger predictions for the holdout purchases."""
    purchases = evaluation.dated_training_rows(EVENTS.read(spark, data_dir))
    return challenger.compare_with_baseline(
        purchases, PRODUCTS.read(spark, data_dir), HELD_OUT_FROM
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its trailing 7-day user and product features."""
    return jobs.build_history_features(
        spark, EVENTS.path(data_dir), scratch_path(spark, "features")
    ).table


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual purchases per product for the first holdout week."""
    return jobs.forecast_demand(
        spark, EVENTS.path(data_dir), scratch_path(spark, "forecast"), HELD_OUT_FROM
    ).table


def conversion_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of each holdout session."""
    return propensity.predict_conversion(
        timed_sessions(EVENTS.read(spark, data_dir)), HELD_OUT_FROM
    )


def return_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of returning in the first holdout week."""
    return propensity.predict_return(EVENTS.read(spark, data_dir), HELD_OUT_FROM)


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, training on the events before the holdout period."""
    return factors.learn_recommendations(EVENTS.read(spark, data_dir), HELD_OUT_FROM)


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three recommenders and report their hits in the holdout period."""
    return backtest.backtest_recommenders(EVENTS.read(spark, data_dir), HELD_OUT_FROM)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn product embeddings from the order of products within sessions."""
    return factors.embed_products(EVENTS.read(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    return segments.segment_users(EVENTS.read(spark, data_dir))
