"""Session tables and reports built from a shop's data directory. Job output is written to scratch paths."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.scratch import scratch_path
from clickloom.sessions import jobs, paths, reports
from clickloom.sessions.cutting import sessionize, timed_sessions
from clickloom.sessions.labels import label_events
from clickloom.sources.shop import DELIVERIES, EVENTS


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session (30-minute inactivity gap) with its metrics and first-touch device and source."""
    return sessionize(EVENTS.read(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start and end times, event counts and revenue."""
    return sessions(spark, data_dir).drop("device", "traffic_source")


def first_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device and traffic source of each session's first event."""
    return sessions(spark, data_dir).select("session_id", "device", "traffic_source")


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job and return the table it writes."""
    return jobs.build_sessions(
        spark, EVENTS.path(data_dir), scratch_path(spark, "sessions")
    ).table


def updated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored session table after applying late-arriving events."""
    output_path = scratch_path(spark, "sessions")
    return jobs.update_sessions(
        spark, EVENTS.path(data_dir), DELIVERIES.path(data_dir), output_path
    ).table


def session_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session ID remapping caused by late-arriving events."""
    return jobs.map_session_ids(
        spark,
        EVENTS.path(data_dir),
        DELIVERIES.path(data_dir),
        scratch_path(spark, "remap"),
    ).table


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label known users' events with their session ID, position in the session and previous timestamp."""
    return label_events(
        EVENTS.read(spark, data_dir).select("event_id", "user_id", "event_timestamp")
    )


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known users' events with the previous timestamp and a session-start flag."""
    return event_labels(spark, data_dir).drop("session_id", "event_position")


def events_with_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known users' events with all their columns plus the session ID."""
    return label_events(EVENTS.read(spark, data_dir)).select(
        "session_id", *EVENTS.schema.names
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the session table."""
    return reports.summarize_sessions(sessions(spark, data_dir))


def gap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session summary metrics across six inactivity gaps."""
    return reports.compare_gaps(EVENTS.read(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session KPIs by first-touch source and device."""
    return reports.daily_kpis(timed_sessions(EVENTS.read(spark, data_dir)))


def concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions per minute."""
    return reports.concurrency(timed_sessions(EVENTS.read(spark, data_dir)))


def approximate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of session duration, event count and revenue per device."""
    return reports.approximate_quantiles(timed_sessions(EVENTS.read(spark, data_dir)))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common paths through the funnel steps."""
    return paths.top_paths(EVENTS.read(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between consecutive events and their timing, per device."""
    return paths.event_transitions(EVENTS.read(spark, data_dir))
