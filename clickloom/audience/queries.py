"""User and channel reports that read from a shop's data directory. Job outputs are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.audience import attribution, jobs, reach, users
from clickloom.plans.scratch import scratch_path
from clickloom.sessions.cutting import timed_sessions
from clickloom.sources.shop import EVENTS


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime metrics per user."""
    return users.user_profiles(EVENTS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for cohorts defined by first active week and first-touch source."""
    return users.cohort_retention(EVENTS.read(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, 7-day and 28-day active user counts, along with new user counts."""
    return users.rolling_active_users(EVENTS.read(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each source's users who have not yet purchased, by days since their first visit."""
    return users.time_to_first_purchase(EVENTS.read(spark, data_dir))


def robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawlers and shared accounts flagged by the bot filtering job."""
    output_paths = scratch_path(spark, "robots"), scratch_path(spark, "events")
    return jobs.remove_robots(spark, EVENTS.path(data_dir), *output_paths).table


def rule_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per traffic source under first-touch, last-touch and linear attribution."""
    return attribution.rule_based_attribution(EVENTS.read(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic source's removal effect and credit share."""
    return attribution.markov_attribution(timed_sessions(EVENTS.read(spark, data_dir)))


def approximate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users per traffic source from stored sketches."""
    return jobs.build_reach(
        spark, EVENTS.path(data_dir), scratch_path(spark, "sketches")
    ).table


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of traffic sources."""
    return reach.audience_overlap(EVENTS.read(spark, data_dir))
