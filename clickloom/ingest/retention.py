"""Event table retention: keep recent events and roll older ones up into anonymous daily totals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.clock import midnight
from clickloom.functions.events import event_date
from clickloom.plans.running import JobResult, report_job_result
from clickloom.plans.scratch import discards_scratch, materialize
from clickloom.sources import files
from clickloom.sources.tables import (
    is_path,
    read_table,
    replace_table,
    require_disjoint_paths,
    set_aside,
    table_exists,
)

_GROUP = ("event_date", "event_type", "product_id")
_DATE_FOLDER = "event_date="


@discards_scratch
def expire_events(
    spark: SparkSession, events: str, totals: str, as_of: date, keep_days: int = 30
) -> JobResult:
    """Roll up events dated more than `keep_days` before `as_of` into `totals`, and remove them from `events`.

    Events with a null timestamp never expire. A table partitioned into `event_date` directories only has its expired
    partitions moved out; any other is rewritten. The result covers both tables, distinguished by `stored_in`.

    Totals are written first, and new rows record their source file in `folded_from`. If a later run finds that file
    still in the event table, the earlier run was interrupted, and its totals are replaced to avoid double counting.
    """
    require_disjoint_paths(spark, [events], [totals])
    events_df = _read_events(spark, events)
    cutoff_date = as_of - timedelta(days=keep_days)
    has_date_dirs = is_path(events) and files.holds(spark, events, f"{_DATE_FOLDER}*")
    is_expired = (
        F.col("event_date") < cutoff_date
        if has_date_dirs
        else F.col("event_timestamp") < midnight(cutoff_date)
    )
    file_id = F.expr(
        "concat(_metadata.file_name, '@', unix_millis(_metadata.file_modification_time)) AS folded_from"
    )
    expired_totals = materialize(
        _aggregate_totals(events_df.filter(is_expired), file_id)
    )
    rows_expired = expired_totals.agg(F.sum("total_events")).first()[0] or 0

    if not table_exists(spark, totals):
        replace_table(expired_totals, totals)
    elif rows_expired:
        previous_totals = read_table(spark, totals).join(
            expired_totals, ["event_date", "folded_from"], "anti"
        )
        replace_table(expired_totals.unionByName(previous_totals), totals)
    if has_date_dirs:
        for (day,) in (
            expired_totals.selectExpr("string(event_date)").distinct().collect()
        ):
            set_aside(spark, events, _DATE_FOLDER + day)
    elif rows_expired:
        partition_cols = ["event_date"] if "event_date" in events_df.columns else []
        replace_table(
            events_df.filter(~is_expired.eqNullSafe(True)), events, partition_cols
        )

    retained = _read_events(spark, events)
    rolled_up = _summed(
        read_table(spark, totals).groupBy(*_GROUP, F.expr("'totals' AS stored_in")),
        "total_events",
    )
    return report_job_result(
        "expire",
        rolled_up.union(_aggregate_totals(retained, F.expr("'events' AS stored_in"))),
        rows_expired=rows_expired,
    )


def _read_events(spark: SparkSession, table: str) -> DataFrame:
    """Read the event table, with an explicit schema if all partitions expired and left no files to infer it from."""
    is_empty = (
        is_path(table)
        and not files.is_file(spark, table)
        and not files.holds(spark, table, "[!_.]*")
    )
    return (
        spark.read.schema(schemas.EVENTS).parquet(table)
        if is_empty
        else read_table(spark, table)
    )


def _aggregate_totals(events: DataFrame, source_col: Column) -> DataFrame:
    return _summed(events.groupBy(event_date(), *_GROUP[1:], source_col), "1")


def _summed(grouped: GroupedData, size: str) -> DataFrame:
    return grouped.agg(
        F.expr(f"sum({size}) AS total_events"),
        F.expr("CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue"),
    )
