"""Run each streaming job on a table in a shop data directory and return its result. Outputs go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.queries import store_with_model
from clickloom.plans.scratch import scratch_path
from clickloom.sources.shop import EVENTS, HITS, LINES, PRODUCTS
from clickloom.streaming import counters, events, timelines
from clickloom.streaming.runner import StreamSource


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON lines by file and status."""
    return events.ingest_lines(
        spark, StreamSource(LINES.path(data_dir)), scratch_path(spark, "stream")
    ).table


def enriched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich tracker hits with product data to produce events."""
    return events.enrich(
        spark,
        StreamSource(HITS.path(data_dir)),
        PRODUCTS.path(data_dir),
        scratch_path(spark, "stream"),
    ).table


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream."""
    return events.deduplicate(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table


def cart_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount for each add-to-cart event, using a model pretrained on the full event table."""
    store = store_with_model(spark, data_dir)
    return events.score_carts(
        spark, StreamSource(EVENTS.path(data_dir)), store, scratch_path(spark, "stream")
    ).table


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel by traffic source and device."""
    return counters.funnel(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table


def revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue by source over one-hour windows that slide every 15 minutes."""
    return counters.revenue_windows(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by user count for each hour."""
    return counters.trending_products(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product pair, count the users who interacted with both products."""
    return counters.pair_counts(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table, including open sessions."""
    return timelines.sessions(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each add-to-cart event led to a purchase within an hour."""
    return timelines.cart_outcomes(
        spark, StreamSource(EVENTS.path(data_dir)), scratch_path(spark, "stream")
    ).table
