"""Batch jobs that load, validate, clean and correct events."""

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.functions.events import event_date
from clickloom.ingest import lines, quality
from clickloom.ingest.hits import enrich_hits, event_uuid
from clickloom.ingest.store import EventStore
from clickloom.plans.running import JobResult, report_job_result, run_concurrently
from clickloom.plans.scratch import discards_scratch, materialize
from clickloom.sources.keyed import KeyedTable, read_keyed
from clickloom.sources.tables import read_table, replace_table, require_disjoint_paths

_DATE_PARTITION_COLUMNS = ["event_date"]


def build_events(
    spark: SparkSession,
    hits: str,
    catalog: str,
    events_output: str,
    products_output: str,
) -> JobResult:
    """Overwrite the typed product and event tables from tracker hits and a catalog, and profile the events.

    The event table retains `hit_id` so each event can be traced to its source hit.
    """
    require_disjoint_paths(spark, [hits, catalog], [events_output, products_output])
    typed_hits = schemas.cast_to(read_table(spark, hits), schemas.HITS)
    return write_shop_tables(
        typed_hits, read_table(spark, catalog), events_output, products_output
    )


def write_shop_tables(
    hits: DataFrame, catalog: DataFrame, events_output: str, products_output: str
) -> JobResult:
    """Write the same tables as `build_events`, taking the hits and catalog as DataFrames."""
    products = replace_table(
        schemas.cast_to(catalog, schemas.PRODUCTS), products_output
    )
    enriched = enrich_hits(hits, products).withColumn("event_id", event_uuid())
    events = replace_table(
        enriched.select("hit_id", *schemas.EVENTS.names), events_output
    )
    return report_job_result(
        "events", events, **quality.profile_events(events).first().asDict()
    )


def load_lines(
    spark: SparkSession, source: str, events_output: str, quarantine_output: str
) -> JobResult:
    """Overwrite the event and quarantine tables from a table of JSON lines, keeping the first line per event.

    The result table lists every input line with its status and, if accepted, its event.
    """
    require_disjoint_paths(spark, [source], [events_output, quarantine_output])
    parsed_lines = materialize(
        lines.parse_lines(read_table(spark, source, schemas.LINES))
    )
    valid_events = lines.deduplicate_valid_events(parsed_lines).select(
        "*", event_date()
    )
    loaded_events, _ = run_concurrently(
        spark,
        lambda: replace_table(valid_events, events_output, _DATE_PARTITION_COLUMNS),
        lambda: replace_table(lines.invalid_lines(parsed_lines), quarantine_output),
    )
    return JobResult(lines.reconcile_lines(parsed_lines, loaded_events))


def report_quality(
    spark: SparkSession, source: str, catalog: str, output: str
) -> JobResult:
    """Validate an event table's schema, then write the number of rows that fail each data quality rule."""
    require_disjoint_paths(spark, [source, catalog], [output])
    events = read_table(spark, source, schemas.EVENTS)
    products = read_table(spark, catalog, schemas.PRODUCTS)
    return JobResult(replace_table(quality.check_events(events, products), output))


@discards_scratch
def curate(
    spark: SparkSession,
    source: str,
    catalog: str,
    events_output: str,
    quarantine_output: str,
) -> JobResult:
    """Overwrite the curated event table, partitioned by date, and the quarantine table of rejected events.

    The result table is the union of both outputs; `reject_reason` is null for valid events.
    """
    require_disjoint_paths(spark, [source, catalog], [events_output, quarantine_output])
    events = read_table(spark, source, schemas.EVENTS)
    products = read_table(spark, catalog, schemas.PRODUCTS)
    curated = materialize(quality.curate_events(events, products))
    valid_events = curated.filter("reject_reason IS NULL").select(
        *schemas.EVENTS.names, event_date()
    )
    clean_events, rejected_events = run_concurrently(
        spark,
        lambda: replace_table(valid_events, events_output, _DATE_PARTITION_COLUMNS),
        lambda: replace_table(
            curated.filter("reject_reason IS NOT NULL"), quarantine_output
        ),
    )
    return JobResult(
        rejected_events.unionByName(
            clean_events.drop("event_date"), allowMissingColumns=True
        )
    )


def merge_deliveries(
    spark: SparkSession, source: str, deliveries: str, output: str
) -> JobResult:
    """Upsert late and corrected events into the table under `output`, keeping the latest delivery of each event.

    The first run writes the deduplicated events from `source` as the base table.
    """
    require_disjoint_paths(spark, [source, deliveries], [output])
    late_events = read_table(spark, deliveries, schemas.DELIVERIES)
    base_table = KeyedTable(spark, f"{output}/start", schemas.EVENTS, key=["event_id"])
    if base_table.version == 0:
        base_table.overwrite(read_table(spark, source, schemas.EVENTS).distinct())
    store = EventStore(base_table.read(), f"{output}/deliveries")
    version = store.merge(late_events)
    return report_job_result(
        "merge-deliveries", store.with_merge_actions(), event_version=version
    )


def read_merged_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the current events from the table that `merge_deliveries` maintains under `output`."""
    return EventStore(
        read_keyed(spark, f"{output}/start"), f"{output}/deliveries"
    ).events()
