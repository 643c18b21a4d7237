"""Table-to-table jobs for bot filtering and audience reach."""

from pyspark.sql import SparkSession

from clickloom import schemas
from clickloom.audience import reach
from clickloom.audience.users import detect_bots
from clickloom.plans.running import JobResult
from clickloom.sources.tables import read_table, replace_table, require_disjoint_paths


def remove_robots(
    spark: SparkSession,
    source: str,
    robots_output: str,
    events_output: str,
    minute_limit: int = 20,
    session_limit: int = 100,
) -> JobResult:
    """Write the users flagged as crawlers or shared accounts, and a copy of the event table that excludes them."""
    require_disjoint_paths(spark, [source], [robots_output, events_output])
    events = read_table(spark, source, schemas.EVENTS)
    bots = replace_table(
        detect_bots(events, minute_limit, session_limit), robots_output
    )
    replace_table(
        events.join(bots, "user_id", "anti").select(*events.columns), events_output
    )
    return JobResult(bots)


def build_reach(spark: SparkSession, source: str, sketches_output: str) -> JobResult:
    """Write user sketches per date and traffic source, and use them to estimate daily, weekly and overall reach."""
    require_disjoint_paths(spark, [source], [sketches_output])
    sketches = replace_table(
        reach.daily_sketches(read_table(spark, source, schemas.EVENTS)), sketches_output
    )
    return JobResult(reach.reach_by_period(sketches))
