"""Exact user reports: lifetime profiles, cohort retention, active users, time to first purchase and bot detection.

All reports use only events with a user ID and a timestamp. Per-user windows run on rows pre-aggregated by day,
week or time slot, never on raw events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import period_number, week_start
from clickloom.functions.events import (
    deduplicate_events,
    deduplicate_purchases,
    event_date,
    money_total,
    timed_user_events,
)
from clickloom.plans.scratch import materialize
from clickloom.sessions import cutting
from clickloom.sessions.cutting import DEFAULT_GAP_MINUTES, SESSION_KEY, SLOT_KEY


def user_profiles(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return each user's first source, activity, device count, revenue, top category and first converted session."""
    session_stats = (
        cutting.timed_sessions(events, gap_minutes)
        .groupBy("user_id")
        .agg(
            F.expr("min(session_start) AS first_seen"),
            F.expr("max(session_end) AS last_seen"),
            F.expr("min_by(traffic_source, session_no) AS first_source"),
            F.expr("count(*) AS sessions"),
            F.expr("count_if(converted) AS converted_sessions"),
            money_total("session_revenue").alias("revenue"),
            F.expr("min(IF(converted, session_no, NULL)) AS first_converted_session"),
        )
    )
    dimensions = ("event_date", "device", "category")
    dimension_stats = (
        timed_user_events(events)
        .select("user_id", event_date(), "device", "category")
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(F.expr("-count(*) AS rarity"))
        .groupBy("user_id")
        .agg(
            F.expr("count(event_date) AS active_days"),
            F.expr("count(device) AS devices"),
            F.expr(
                "min(IF(category IS NOT NULL, struct(rarity, category), NULL)).category AS top_category"
            ),
        )
    )
    return session_stats.join(dimension_stats, "user_id").select(
        "user_id",
        "first_seen",
        "last_seen",
        "first_source",
        "sessions",
        "converted_sessions",
        "active_days",
        "devices",
        "revenue",
        "top_category",
        "first_converted_session",
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and revenue per cohort (first active week and first-touch source)."""
    user_weeks = (
        deduplicate_purchases(
            timed_user_events(events), "user_id", "event_timestamp", "traffic_source"
        )
        .groupBy("user_id", week_start("event_timestamp").alias("week"))
        .agg(
            F.expr(
                "min(struct(event_timestamp, event_id, traffic_source)).traffic_source AS source"
            ),
            F.expr("count_if(event_type = 'purchase') > 0 AS bought"),
            F.expr("sum(revenue) AS revenue"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_keys = ["cohort_week", "first_source"]
    cohort_weeks = (
        user_weeks.withColumns(
            {
                "cohort_week": F.first("week").over(user_window),
                "first_source": F.first("source").over(user_window),
            }
        )
        .groupBy(
            *cohort_keys,
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(bought) AS buyers"),
            money_total("revenue").alias("revenue"),
        )
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy(*cohort_keys).orderBy("weeks_since")
    )
    return cohort_weeks.withColumn("cohort_users", cohort_size).selectExpr(
        *cohort_keys,
        "weeks_since",
        "cohort_users",
        "active_users",
        "buyers",
        "revenue",
        "active_users / cohort_users AS retention",
    )


def rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count new users and the exact distinct users in each trailing window, for every date with events.

    On any date, a user is counted only via their most recent active day. This turns distinct counts into sums
    over a table keyed by (date, days until the next active day), with at most `max(window_days)` rows per date.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    interval_counts = (
        timed_user_events(events)
        .select("user_id", event_date())
        .distinct()
        .withColumns(
            {
                "next_date": F.lead("event_date").over(user_window),
                "day_no": F.row_number().over(user_window),
            }
        )
        .groupBy(
            "event_date",
            F.expr(
                f"least(datediff(next_date, event_date), {max_window_days}) AS latest_for"
            ),
        )
        .agg(F.expr("count(*) AS users"), F.expr("count_if(day_no = 1) AS newcomers"))
    )
    return (
        interval_counts.withColumn(
            "age", F.expr("explode(sequence(0, latest_for - 1))")
        )
        .groupBy(F.expr("event_date + age AS event_date"))
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, users, 0)) AS users_{days}d")
                for days in window_days
            ),
            F.expr("sum(IF(age = 0, newcomers, NULL)) AS new_users"),
        )
        .filter("new_users IS NOT NULL")
    )


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of calendar days to first purchase for each first-touch source.

    Users without a purchase are `censored` at the last date in the data. `survival` is the estimated share of users
    who have not yet purchased after `days_waited`.
    """
    date_expr = "CAST(event_timestamp AS DATE)"
    users = materialize(
        timed_user_events(events)
        .groupBy("user_id")
        .agg(
            F.expr(
                "min(struct(event_timestamp, event_id, traffic_source)).traffic_source AS first_source"
            ),
            F.expr(f"min({date_expr}) AS started"),
            F.expr(f"max({date_expr}) AS last_seen"),
            F.expr(f"min(IF(event_type = 'purchase', {date_expr}, NULL)) AS bought"),
        )
    )
    end_date = F.coalesce("bought", users.selectExpr("max(last_seen)").scalar())
    counts = (
        users.withColumn("days_waited", F.datediff(end_date, "started"))
        .groupBy("first_source", "days_waited")
        .agg(
            F.expr("count(bought) AS buyers"),
            F.expr("count_if(bought IS NULL) AS censored"),
        )
    )
    source_window = Window.partitionBy("first_source")
    at_risk = (
        F.expr("sum(buyers + censored)")
        .over(source_window.orderBy(F.desc("days_waited")))
        .alias("at_risk")
    )
    survival = F.product(F.expr("1 - buyers / at_risk")).over(
        source_window.orderBy("days_waited")
    )
    return counts.select(
        "first_source", "days_waited", at_risk, "buyers", "censored"
    ).withColumn("survival", survival)


def detect_bots(
    events: DataFrame,
    minute_limit: int = 20,
    session_limit: int = 100,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Return users with at least `minute_limit` events in a calendar minute or `session_limit` in a session.

    `reason` records which threshold was reached: `rate` (per minute), `size` (per session) or `both`.
    """
    user_events = timed_user_events(events)
    minute_counts = (
        cutting.with_slot(
            deduplicate_events(user_events, "user_id", "event_timestamp"), gap_minutes
        )
        .groupBy(*SLOT_KEY, period_number("event_timestamp"))
        .agg(F.expr("min(event_timestamp) AS at"), F.expr("count(*) AS events"))
    )
    slot_stats = minute_counts.groupBy(*SLOT_KEY).agg(
        F.expr("min(at) AS session_start"),
        F.expr("max(at) AS session_end"),
        F.expr("sum(events) AS events"),
        F.expr("max(events) AS peak"),
    )
    rate_condition = f"peak_minute_events >= {minute_limit}"
    size_condition = f"largest_session_events >= {session_limit}"
    flagged_users = (
        cutting.number_sessions(slot_stats, gap_minutes)
        .groupBy(*SESSION_KEY)
        .agg(F.expr("sum(events) AS events"), F.expr("max(peak) AS peak"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(events) AS total_events"),
            F.expr("max(peak) AS peak_minute_events"),
            F.expr("max(events) AS largest_session_events"),
        )
        .filter(f"{rate_condition} OR {size_condition}")
    )
    product_counts = user_events.groupBy("user_id").agg(
        F.expr("count(DISTINCT product_id) AS distinct_products")
    )
    reason_expr = f"CASE WHEN {rate_condition} AND {size_condition} THEN 'both' WHEN {rate_condition} THEN 'rate' ELSE 'size' END"
    return flagged_users.join(product_counts, "user_id").withColumn(
        "reason", F.expr(reason_expr)
    )
