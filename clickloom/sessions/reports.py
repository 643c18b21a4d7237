"""Aggregate session reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import clock_seconds_between, minute_start, period_number
from clickloom.functions.events import SEGMENT, step_counts, timed_user_events
from clickloom.functions.ratios import rounded_ratio
from clickloom.sessions import cutting

_MINUTES_PER_DAY = 1440


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row with total and converted sessions, plus mean duration and event count to one decimal place."""
    return sessions.agg(
        F.expr("count(*) AS total_sessions"),
        F.expr("count_if(converted) AS converted_sessions"),
        rounded_ratio(["sum(duration_seconds)"], ["count(duration_seconds)"], 1).alias(
            "avg_duration_sec"
        ),
        rounded_ratio(["sum(total_events)"], ["count(*)"], 1).alias(
            "avg_events_per_session"
        ),
    )


def compare_gaps(
    events: DataFrame, gaps: Sequence[int] = (5, 15, 30, 60, 120, 720)
) -> DataFrame:
    """Compute session summary metrics for each inactivity gap in `gaps`, given in minutes.

    Time slots sized for the shortest gap are valid for all of them, so every gap shares one scan, shuffle and sort.
    """
    gaps = sorted(set(gaps))
    slots = cutting.summarize_slots(
        timed_user_events(events), gaps[0], *step_counts(("purchase",))
    )
    numbered = cutting.with_idle_time(slots).withColumns(
        {f"no_{gap}": cutting.session_number(gap) for gap in gaps}
    )
    stack_expr = f"stack({len(gaps)}, {', '.join(f'{gap}, no_{gap}' for gap in gaps)}) AS (gap_minutes, session_no)"
    sessions = (
        numbered.selectExpr("*", stack_expr)
        .groupBy("gap_minutes", *cutting.SESSION_KEY)
        .agg(
            clock_seconds_between("min(session_start)", "max(session_end)").alias(
                "duration"
            ),
            F.expr("sum(total_events) AS size"),
            F.expr("sum(purchases) > 0 AS converted"),
        )
    )
    all_gaps = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(gaps)).alias("gap_minutes")
    )
    return (
        sessions.unionByName(all_gaps, allowMissingColumns=True)
        .groupBy("gap_minutes")
        .agg(
            F.expr("count(size) AS sessions"),
            F.expr("count_if(converted) AS converted_sessions"),
            F.expr("count_if(size = 1) AS single_event_sessions"),
            F.expr("avg(duration) AS avg_duration_sec"),
            F.expr("avg(size) AS avg_events"),
        )
    )


def daily_kpis(sessions: DataFrame) -> DataFrame:
    """Compute sessions, users, bounces, conversions, revenue and duration percentiles per date, source and device.

    Percentiles are exact and come from a histogram of whole seconds, which avoids collecting a group's sessions.
    """
    group_cols = ["session_date", *SEGMENT]
    user_window = Window.partitionBy("user_id", *group_cols).orderBy("session_start")
    count_cols = ("sessions", "users", "bounces", "converted_sessions")
    histogram = (
        sessions.withColumn("session_date", F.to_date("session_start"))
        .withColumn("nth_of_user", F.row_number().over(user_window))
        .groupBy(*group_cols, "duration_seconds")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("count_if(nth_of_user = 1) AS users"),
            F.expr("count_if(total_events = 1) AS bounces"),
            F.expr("count_if(converted) AS converted_sessions"),
            F.expr("sum(session_revenue) AS revenue"),
        )
    )
    duration_window = Window.partitionBy(*group_cols).orderBy("duration_seconds")
    group_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumns(
            {
                "up_to": F.sum("sessions").over(duration_window),
                "size": F.sum("sessions").over(group_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_cols),
            F.expr("CAST(coalesce(sum(revenue), 0) AS DECIMAL(20, 2)) AS revenue"),
            F.expr(
                "min(IF(2 * up_to >= size, duration_seconds, NULL)) AS median_seconds"
            ),
            F.expr(
                "min(IF(10 * up_to >= 9 * size, duration_seconds, NULL)) AS p90_seconds"
            ),
        )
    )


def concurrency(sessions: DataFrame) -> DataFrame:
    """Count open, started and ended sessions for each minute with at least one open session.

    Sessions are split at midnight so each day is computed independently, as a running sum of entries and exits
    over at most 1,440 minutes. This avoids exploding each session into one row per minute.
    """
    day_mins = _MINUTES_PER_DAY
    spans = (
        sessions.groupBy(
            period_number("session_start").alias("first"),
            period_number("session_end").alias("last"),
        )
        .agg(F.expr("count(*) AS n"))
        .withColumn(
            "day",
            F.expr(f"explode(sequence(first DIV {day_mins}, last DIV {day_mins}))"),
        )
    )
    entry_sql = f"greatest(first, day * {day_mins}), n, 0L, IF(first DIV {day_mins} = day, n, 0L), 0L"
    exit_sql = f"least(last, (day + 1) * {day_mins} - 1), 0L, n, 0L, IF(last DIV {day_mins} = day, n, 0L)"
    delta_cols = ("entering", "leaving", "started", "ended")
    deltas = (
        spans.selectExpr(
            "day",
            f"stack(2, {entry_sql}, {exit_sql}) AS (changed, {', '.join(delta_cols)})",
        )
        .groupBy("day", "changed")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in delta_cols))
    )
    day_window = Window.partitionBy("day").orderBy("changed")
    running_totals = deltas.withColumns(
        {
            "staying": F.expr("sum(entering - leaving)").over(day_window),
            "next_change": F.lead("changed").over(day_window),
        }
    )
    filled_minutes = F.expr(
        "explode(sequence(changed, IF(staying > 0, next_change - 1, changed)))"
    )
    return running_totals.withColumn("minute", filled_minutes).select(
        minute_start("minute").alias("minute_start"),
        F.expr("staying + IF(minute = changed, leaving, 0) AS open_sessions"),
        F.expr("IF(minute = changed, started, 0) AS started_sessions"),
        F.expr("IF(minute = changed, ended, 0) AS ended_sessions"),
    )


def approximate_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate duration, event count and revenue percentiles per device, with rank error at most 1 / `accuracy`."""
    metrics = {
        "duration_seconds": "duration_seconds",
        "total_events": "total_events",
        "session_revenue": "coalesce(session_revenue, 0)",
    }
    percentiles_sql = ", ".join(map(str, percentiles))
    fractions_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    device_quantiles = sessions.groupBy("device").agg(
        F.expr("count(*) AS sessions"),
        *(
            F.expr(
                f"percentile_approx(double({expr}), array({fractions_sql}), {accuracy}) AS {name}"
            )
            for name, expr in metrics.items()
        ),
    )
    return (
        device_quantiles.unpivot(
            ["device", "sessions"], list(metrics), "metric", "quantiles"
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array({percentiles_sql}), quantiles)) AS (pct, approx_value)",
        )
        .select("device", "metric", "pct", "sessions", "approx_value")
    )
