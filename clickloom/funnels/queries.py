"""Funnel reports over a shop's data directory. Job outputs are written to scratch paths."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.funnels import jobs, sessions, visits
from clickloom.plans.scratch import scratch_path
from clickloom.sessions.cutting import timed_sessions
from clickloom.sources.shop import DELIVERIES, EVENTS


def visit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel steps that each visit reached."""
    return visits.visit_steps(EVENTS.read(spark, data_dir))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total visits and visits reaching each step, per source and device."""
    return visits.funnel_counts(EVENTS.read(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel per source and device, sorted for display."""
    return visits.sort_funnel(visits.funnel(EVENTS.read(spark, data_dir)))


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits with subtotals per source and per device, and a grand total."""
    return visits.segment_totals(EVENTS.read(spark, data_dir))


def updated_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily funnel after applying late deliveries."""
    output = scratch_path(spark, "daily-funnel")
    return jobs.update_daily_funnel(
        spark, EVENTS.path(data_dir), DELIVERIES.path(data_dir), output
    ).table


def conversion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a device's conversion rate deviates sharply from its trailing seven-day baseline."""
    return visits.conversion_alerts(EVENTS.read(spark, data_dir))


def sampled_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the funnel from a one-in-ten sample of users."""
    return jobs.sample_funnel(
        spark, EVENTS.path(data_dir), scratch_path(spark, "sample")
    ).table


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel over inactivity-based sessions."""
    return sessions.session_funnel(timed_sessions(EVENTS.read(spark, data_dir)))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel, where steps must occur in sequence within a session."""
    return sessions.ordered_funnel(EVENTS.read(spark, data_dir))
