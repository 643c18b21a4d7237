"""Table-to-table jobs that build and maintain the session table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.events import timed_user_events
from clickloom.ingest.store import (
    DatedEventStore,
    collect_event_dates,
    latest_deliveries,
)
from clickloom.operators.sieve import BloomFilter
from clickloom.plans.running import JobResult, report_job_result
from clickloom.plans.scratch import discards_scratch, materialize
from clickloom.sessions import cutting
from clickloom.sessions.cutting import (
    DEFAULT_GAP_MINUTES,
    SESSION_METRICS_SCHEMA,
    sessionize,
)
from clickloom.sessions.labels import remap_session_ids
from clickloom.sessions.reports import summarize_sessions
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import (
    empty_table,
    read_columns,
    read_table,
    replace_table,
    require_disjoint_paths,
)

SESSIONS_SCHEMA = schemas.schema_of(
    schemas.schema_of(session_id="string", user_id="long"), SESSION_METRICS_SCHEMA
)
_USER_DAY_KEY = ["user_id", "event_date"]


@discards_scratch
def build_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    inactivity_minutes: int = DEFAULT_GAP_MINUTES,
) -> JobResult:
    """Sessionize an event table, overwrite the session table and report summary metrics."""
    require_disjoint_paths(spark, [source], [output])
    events = read_columns(spark, source, schemas.EVENTS, cutting.INPUT_COLUMNS)
    sessions = replace_table(sessionize(events, inactivity_minutes), output)
    return report_job_result(
        "sessions", sessions, **summarize_sessions(sessions).first().asDict()
    )


@discards_scratch
def update_sessions(
    spark: SparkSession,
    source: str,
    deliveries: str,
    output: str,
    inactivity_minutes: int = DEFAULT_GAP_MINUTES,
) -> JobResult:
    """Incrementally apply late deliveries to the session table under `output`, recomputing only affected users.

    The first run stores the sessions of the deduplicated events in `source`. Later runs must use the same source
    and inactivity timeout, and accept both new and replayed deliveries. Per-user slot aggregates are also
    persisted, so only events from changed days are reread, even for a user with years of history.
    """
    require_disjoint_paths(spark, [source, deliveries], [output])
    store = DatedEventStore(spark, source, output)

    def build_slots(events: DataFrame) -> DataFrame:
        spans = cutting.daily_slots(timed_user_events(events), inactivity_minutes)
        return spans.drop("slot").withColumn(
            "event_date", F.expr("CAST(session_start AS DATE)")
        )

    slot_table = KeyedTable(
        spark,
        f"{output}/slots",
        build_slots(empty_table(spark, schemas.EVENTS)).schema,
        _USER_DAY_KEY,
    )
    session_table = KeyedTable(
        spark, f"{output}/sessions", SESSIONS_SCHEMA, key=["user_id"]
    )

    def compute_sessions(users: DataFrame | None) -> DataFrame:
        inputs = store.events_on({None}, slot_table.position), slot_table.read().drop(
            "event_date"
        )
        untimed_events, spans = (
            df if users is None else df.join(users, "user_id", "semi") for df in inputs
        )
        return sessionize(untimed_events, inactivity_minutes, spans)

    if session_table.version == 0:
        slot_table.overwrite(build_slots(store.events()), store.version)
        session_table.overwrite(compute_sessions(None), store.version)
    recomputed_user_count = 0
    for changes, version in store.catch_up(
        [slot_table, session_table], read_table(spark, deliveries, schemas.DELIVERIES)
    ):
        if slot_table.position < version:
            affected_days = materialize(
                timed_user_events(changes).select(*_USER_DAY_KEY).distinct()
            )
            events, _ = BloomFilter(affected_days).split(
                store.events_on(collect_event_dates(affected_days), version)
            )
            slot_table.upsert(
                build_slots(events).join(affected_days, _USER_DAY_KEY, "semi"),
                delete=affected_days,
                position=version,
            )
        affected_users = materialize(changes.select("user_id").dropna().distinct())
        session_table.upsert(
            compute_sessions(affected_users), delete=affected_users, position=version
        )
        recomputed_user_count += affected_users.count()
    return report_job_result(
        "update-sessions",
        session_table.read(),
        event_version=store.version,
        users_redone=recomputed_user_count,
    )


@discards_scratch
def map_session_ids(
    spark: SparkSession,
    source: str,
    deliveries: str,
    output: str,
    inactivity_minutes: int = DEFAULT_GAP_MINUTES,
) -> JobResult:
    """Write the old-to-new session id mapping caused by late deliveries, so downstream tables can be rekeyed."""
    require_disjoint_paths(spark, [source, deliveries], [output])
    events = read_table(spark, source, schemas.EVENTS)
    corrections = latest_deliveries(read_table(spark, deliveries, schemas.DELIVERIES))
    return JobResult(
        replace_table(
            remap_session_ids(events, corrections, inactivity_minutes), output
        )
    )
