"""Batch jobs that build funnel tables."""

from pyspark.sql import SparkSession

from clickloom import schemas
from clickloom.functions.events import SEGMENT, STEPS
from clickloom.funnels import visits
from clickloom.ingest.store import DatedEventStore, collect_event_dates
from clickloom.plans.running import JobResult, report_job_result
from clickloom.plans.scratch import discards_scratch
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import (
    read_columns,
    read_table,
    replace_table,
    require_disjoint_paths,
)

DAILY_FUNNEL = schemas.schema_of(
    event_date="date",
    traffic_source="string",
    device="string",
    visits="long",
    **{f"{step}_visits": "long" for step in STEPS},
)


def build_funnel(spark: SparkSession, source: str, output: str) -> JobResult:
    """Overwrite the conversion funnel table with one row per source, device and step, sorted in that order."""
    require_disjoint_paths(spark, [source], [output])
    events = read_columns(
        spark,
        source,
        schemas.EVENTS,
        ("user_id", "event_timestamp", "event_type", *SEGMENT),
    )
    funnel = replace_table(visits.sort_funnel(visits.funnel(events)), output)
    return JobResult(visits.sort_funnel(funnel))


@discards_scratch
def update_daily_funnel(
    spark: SparkSession, source: str, deliveries: str, output: str
) -> JobResult:
    """Incrementally update the daily funnel under `output` from late deliveries, recomputing only affected dates.

    The first run writes the funnel for `source`, partitioned by date. If a correction changes an event's date,
    both the old and new dates are recomputed.
    """
    require_disjoint_paths(spark, [source, deliveries], [output])
    store = DatedEventStore(spark, source, output)
    table = KeyedTable(
        spark,
        f"{output}/funnel",
        DAILY_FUNNEL,
        ["event_date"],
        {"event_date": "event_date"},
    )
    if table.version == 0:
        table.overwrite(visits.daily_funnel(store.events()), store.version)
    restated_dates = set()
    for changes, version in store.catch_up(
        [table], read_table(spark, deliveries, schemas.DELIVERIES)
    ):
        affected_dates = collect_event_dates(changes) - {None}
        delete_keys = changes.select("event_date").dropna().distinct()
        table.upsert(
            visits.daily_funnel(store.events_on(affected_dates, version)),
            delete=delete_keys,
            position=version,
        )
        restated_dates |= affected_dates
    return report_job_result(
        "update-daily-funnel",
        table.read(),
        event_version=store.version,
        dates_restated=len(restated_dates),
    )


def sample_funnel(
    spark: SparkSession,
    source: str,
    sample_output: str,
    one_in: int = 10,
    seed: int = 0,
) -> JobResult:
    """Write all events for a deterministic sample of users and estimate the funnel from that sample."""
    require_disjoint_paths(spark, [source], [sample_output])
    events = read_table(spark, source, schemas.EVENTS)
    sample = replace_table(visits.sample_users(events, one_in, seed), sample_output)
    return JobResult(visits.estimate_funnel(sample, one_in))
