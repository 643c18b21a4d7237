"""Jobs to train, store, compare and apply the purchase amount model, and to forecast demand."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.clock import midnight
from clickloom.models import demand, evaluation, history, ridge
from clickloom.models.store import DEFAULT_MODEL_NAME, DEFAULT_VERSION, ModelStore
from clickloom.plans.running import JobResult, report_job_result, run_concurrently
from clickloom.plans.scratch import discards_scratch, materialize
from clickloom.sources.tables import (
    empty_table,
    read_columns,
    read_table,
    replace_table,
    require_disjoint_paths,
)

_TRAINING_COLUMNS = ("event_type", "product_id", "category", "revenue")
_COMPARISON_SCHEMA = schemas.schema_of(
    version="string",
    training_rows="long",
    test_rows="long",
    rmse="double",
    mae="double",
    r2="double",
)


def train(
    spark: SparkSession,
    source: str,
    model_store: str,
    model_name: str = DEFAULT_MODEL_NAME,
    version: str = DEFAULT_VERSION,
    alpha: float = ridge.DEFAULT_ALPHA,
) -> JobResult:
    """Fit the purchase amount model on all valid purchases, save it as a new version, and report training metrics."""
    store = ModelStore(spark, model_store)
    store.require_unused(model_name, version)
    events = read_columns(spark, source, schemas.EVENTS, _TRAINING_COLUMNS)
    model, report = ridge.fit_and_report(events, alpha)
    versioned_report = report.select(
        F.lit(model_name).alias("model_name"), F.lit(version).alias("version"), "*"
    )
    store.save(
        model, model_name, version, ridge.training_rows(events), versioned_report
    )
    stored_report = store.report(model_name, version)
    return report_job_result("train", stored_report, **stored_report.first().asDict())


def score_catalog(
    spark: SparkSession,
    catalog: str,
    model_store: str,
    output: str,
    model_name: str = DEFAULT_MODEL_NAME,
    version: str = DEFAULT_VERSION,
) -> JobResult:
    """Predict each catalog product's purchase amount with a stored model and overwrite the output table."""
    require_disjoint_paths(spark, [catalog, model_store], [output])
    model = ModelStore(spark, model_store).load(model_name, version)
    products = read_table(spark, catalog, schemas.PRODUCTS).select(
        "product_id", "category"
    )
    return JobResult(replace_table(model.predict(products), output))


def compare_versions(
    spark: SparkSession,
    source: str,
    model_store: str,
    old_until: date,
    new_until: date,
    model_name: str = DEFAULT_MODEL_NAME,
    old_version: str = "v1",
    new_version: str = "v2",
) -> JobResult:
    """Train and save one version per cutoff date, then reload and evaluate both on purchases from the later cutoff on.

    A version without training rows is neither saved nor reported.
    """
    store = ModelStore(spark, model_store)
    cutoffs = {old_version: old_until, new_version: new_until}
    for version in cutoffs:
        store.require_unused(model_name, version)
    purchases = evaluation.dated_training_rows(
        read_table(spark, source, schemas.EVENTS)
    )
    dataset = materialize(
        purchases.select("event_timestamp", "product_id", "category", "revenue")
    )
    test_df = dataset.filter(
        F.col("event_timestamp") >= midnight(max(old_until, new_until))
    )

    def train_and_evaluate(version: str, until: date) -> DataFrame:
        train_df = dataset.filter(F.col("event_timestamp") < midnight(until))
        num_rows = train_df.count()
        if num_rows == 0:
            return empty_table(spark, _COMPARISON_SCHEMA)
        store.save(ridge.fit(train_df), model_name, version, train_df)
        metrics = evaluation.evaluate_model(store.load(model_name, version), test_df)
        return metrics.select(
            F.lit(version).alias("version"),
            F.expr(f"{num_rows}L AS training_rows"),
            "*",
        )

    results = run_concurrently(
        spark, *(partial(train_and_evaluate, *cutoff) for cutoff in cutoffs.items())
    )
    return JobResult(reduce(DataFrame.union, results))


def tune(
    spark: SparkSession,
    source: str,
    model_store: str,
    version: str,
    model_name: str = DEFAULT_MODEL_NAME,
    folds: int = 5,
) -> JobResult:
    """Tune the L2 penalty by cross-validation over days and save the refitted best model as a new version."""
    store = ModelStore(spark, model_store)
    store.require_unused(model_name, version)
    train_df = evaluation.dated_training_rows(read_table(spark, source, schemas.EVENTS))
    scores, best_model = evaluation.search_alpha(train_df, folds=folds)
    if best_model is not None:
        store.save(best_model, model_name, version, train_df, scores)
    return report_job_result("tune", scores, stored=best_model is not None)


def train_segments(
    spark: SparkSession, source: str, weights_output: str, min_rows: int = 10
) -> JobResult:
    """Fit a model per source and device, overwrite the weights table, and compare each with the global model."""
    require_disjoint_paths(spark, [source], [weights_output])
    comparison, terms = evaluation.fit_segments(
        ridge.training_rows(read_table(spark, source, schemas.EVENTS)), min_rows
    )
    replace_table(terms, weights_output)
    return JobResult(comparison)


@discards_scratch
def build_history_features(spark: SparkSession, source: str, output: str) -> JobResult:
    """Overwrite the training table with point-in-time user and product features for each purchase."""
    require_disjoint_paths(spark, [source], [output])
    events = read_columns(spark, source, schemas.EVENTS, history.INPUT)
    return JobResult(replace_table(history.purchase_histories(events), output))


@discards_scratch
def forecast_demand(
    spark: SparkSession, source: str, output: str, first_day: date
) -> JobResult:
    """Forecast purchases per product for the week starting on `first_day` and overwrite the output table."""
    require_disjoint_paths(spark, [source], [output])
    events = read_columns(spark, source, schemas.EVENTS, demand.INPUT_COLUMNS)
    return JobResult(replace_table(demand.forecast_demand(events, first_day), output))
