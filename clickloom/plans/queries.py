"""Queries that run the multi-output jobs on a shop's data directory. Job outputs are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.ingest.store import EVENT_COMPRESSION, latest_deliveries
from clickloom.operators.sieve import BloomFilter, distinct_rows
from clickloom.plans import batches, releases
from clickloom.plans.scratch import materialize, scratch_path
from clickloom.sources.shop import DELIVERIES, EVENTS
from clickloom.sources.tables import replace_table


def analytics_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel table that the analytics job writes along with the product pairs."""
    output_paths = scratch_path(spark, "funnel"), scratch_path(spark, "pairs")
    return batches.run_analytics(spark, EVENTS.path(data_dir), *output_paths).table


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count and control total of each output."""
    return batches.refresh_all(
        spark, EVENTS.path(data_dir), scratch_path(spark, "refresh")
    ).table


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a release from the raw events, then one from the corrected events, and return the per-table diff."""
    location = scratch_path(spark, "releases")
    corrected_path = scratch_path(spark, "events")
    late_events = materialize(
        latest_deliveries(DELIVERIES.read(spark, data_dir)).drop("delivery_id")
    )
    unchanged_events = BloomFilter(late_events.select("event_id")).anti_join(
        distinct_rows(EVENTS.read(spark, data_dir))
    )
    replace_table(
        unchanged_events.union(late_events),
        corrected_path,
        compression=EVENT_COMPRESSION,
    )
    releases.publish_release(spark, EVENTS.path(data_dir), location, "raw")
    return releases.publish_release(spark, corrected_path, location, "corrected").table
