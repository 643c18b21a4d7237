"""Ingestion queries over a shop's data directory. Job outputs are written to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.events import event_date
from clickloom.ingest import jobs
from clickloom.ingest.hits import enrich_hits
from clickloom.ingest.lateness import lateness_by_horizon
from clickloom.ingest.quality import profile_events
from clickloom.ingest.retention import expire_events
from clickloom.plans.scratch import scratch_path
from clickloom.sources.shop import DELIVERIES, EVENTS, HITS, LINES, PRODUCTS
from clickloom.sources.tables import replace_table

# The dates of two weekly runs of the retention job.
RETENTION_RUNS = (date(2025, 3, 31), date(2025, 4, 7))


def enriched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracker hits enriched with the catalog's category and purchase revenue."""
    return enrich_hits(HITS.read(spark, data_dir), PRODUCTS.read(spark, data_dir))


def built_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed event table built from tracker hits and the catalog."""
    output_paths = scratch_path(spark, "events"), scratch_path(spark, "products")
    return jobs.build_events(
        spark, HITS.path(data_dir), PRODUCTS.path(data_dir), *output_paths
    ).table


def loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON line's load status, and its event if the line was accepted."""
    output_paths = scratch_path(spark, "events"), scratch_path(spark, "quarantine")
    return jobs.load_lines(spark, LINES.path(data_dir), *output_paths).table


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary counts for the event table."""
    return profile_events(EVENTS.read(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of event rows that violate each data quality rule."""
    return jobs.report_quality(
        spark,
        EVENTS.path(data_dir),
        PRODUCTS.path(data_dir),
        scratch_path(spark, "quality"),
    ).table


def curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, cleaned events, with a reject reason for those that were quarantined."""
    output_paths = scratch_path(spark, "events"), scratch_path(spark, "quarantine")
    return jobs.curate(
        spark, EVENTS.path(data_dir), PRODUCTS.path(data_dir), *output_paths
    ).table


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table after merging late deliveries, with each event's merge action."""
    output_path = scratch_path(spark, "events")
    return jobs.merge_deliveries(
        spark, EVENTS.path(data_dir), DELIVERIES.path(data_dir), output_path
    ).table


def retained_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run retention twice and return counts and revenue by date, type and product from the event and totals tables."""
    events_path = scratch_path(spark, "events")
    totals_path = scratch_path(spark, "totals")
    replace_table(
        EVENTS.read(spark, data_dir).select("*", event_date()),
        events_path,
        ["event_date"],
    )
    return [
        expire_events(spark, events_path, totals_path, as_of)
        for as_of in RETENTION_RUNS
    ][-1].table


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines and events a streaming job would lose at each watermark horizon."""
    return lateness_by_horizon(LINES.read(spark, data_dir))
