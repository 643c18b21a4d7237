"""Jobs that produce multiple outputs from one event table."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.affinity.jobs import build_product_pairs
from clickloom.funnels.jobs import build_funnel
from clickloom.models.jobs import train
from clickloom.models.store import DEFAULT_MODEL_NAME, DEFAULT_VERSION, ModelStore
from clickloom.plans.running import JobResult, report_job_result, run_concurrently
from clickloom.sessions.jobs import build_sessions
from clickloom.sources import files
from clickloom.sources.tables import (
    read_table,
    require_disjoint_paths,
    require_same_source,
)


def run_analytics(
    spark: SparkSession, source: str, funnel_output: str, pairs_output: str
) -> JobResult:
    """Overwrite the conversion funnel and product pair tables. The result's table is the funnel."""
    require_disjoint_paths(spark, [source], [funnel_output, pairs_output])
    events_read, funnel_result, _ = run_concurrently(
        spark,
        read_table(spark, source).count,
        lambda: build_funnel(spark, source, funnel_output),
        lambda: build_product_pairs(spark, source, pairs_output),
    )
    return report_job_result("analytics", funnel_result.table, events_read=events_read)


def refresh_all(
    spark: SparkSession, source: str, location: str, batch: str = DEFAULT_VERSION
) -> JobResult:
    """Refresh the sessions, funnel, product pairs and model under `location`, and report control totals.

    Each output gets a completion marker for `batch` once it is written, so rerunning the batch rebuilds only the
    outputs without one. Give each new batch a unique name, such as its date; it is also used as the model version.
    A batch name already used with another source, or with different files in the same source, is rejected.
    """
    read_table(spark, source, schemas.EVENTS)
    require_same_source(spark, source, f"{location}/progress/{batch}/source")
    store = ModelStore(spark, f"{location}/models")
    has_model = store.has(DEFAULT_MODEL_NAME, batch)
    builders: dict[str, Callable[[], object]] = {
        "sessions": lambda: build_sessions(spark, source, f"{location}/sessions"),
        "funnel": lambda: build_funnel(spark, source, f"{location}/funnel"),
        "product_pairs": lambda: build_product_pairs(
            spark, source, f"{location}/product_pairs"
        ),
        "model": lambda: has_model
        or train(spark, source, f"{location}/models", version=batch),
    }

    def get_marker_path(output: str) -> str:
        return f"{location}/progress/{batch}/{output}.complete"

    def build_output(output: str) -> None:
        builders[output]()
        files.touch(spark, get_marker_path(output))

    pending_outputs = [
        output
        for output in builders
        if not files.exists(spark, get_marker_path(output))
    ]
    run_concurrently(
        spark, *(partial(build_output, output) for output in pending_outputs)
    )
    return report_job_result(
        "refresh-all",
        _control_totals(spark, location, store, batch),
        built=pending_outputs,
    )


def _control_totals(
    spark: SparkSession, location: str, store: ModelStore, version: str
) -> DataFrame:
    control_cols = {
        "sessions": "total_events",
        "funnel": "sessions",
        "product_pairs": "co_occurrence_count",
    }
    table_totals = [
        read_table(spark, f"{location}/{output}").selectExpr(
            f"'{output}' AS output_name",
            "count(*) AS row_count",
            f"coalesce(sum({column}), 0) AS control_total",
        )
        for output, column in control_cols.items()
    ]
    model_totals = store.report(DEFAULT_MODEL_NAME, version).selectExpr(
        "'model'", "category_levels + 2", "training_rows"
    )
    return reduce(DataFrame.union, [*table_totals, model_totals])
