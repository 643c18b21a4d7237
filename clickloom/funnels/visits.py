"""Visit-level conversion funnel.

A visit groups events by user, source, device and date; null is a valid value for each key. A visit reaches
a step if it has an event of that type, in any order, so a later step can have more visits than an earlier one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import SEGMENT, STEPS, event_date
from clickloom.functions.ratios import rounded_ratio


def visit_steps(
    events: DataFrame, steps: Sequence[str] = STEPS, group_by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return one row per visit, with a 0/1 `reached_<step>` flag for each step."""
    step_flags = (
        F.expr(f"max(IF(event_type = {step!r}, 1, 0)) AS `reached_{step}`")
        for step in steps
    )
    return events.groupBy("user_id", *group_by, event_date()).agg(*step_flags)


def visit_totals(steps: Sequence[str] = STEPS) -> list[Column]:
    """Return the `visits` and `<step>_visits` aggregate expressions for the output of `visit_steps`."""
    return [
        F.expr("count(*) AS visits"),
        *(F.expr(f"sum(`reached_{step}`) AS `{step}_visits`") for step in steps),
    ]


def funnel_counts(
    events: DataFrame, steps: Sequence[str] = STEPS, group_by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Count total visits and visits reaching each step, with one row per segment."""
    return (
        visit_steps(events, steps, group_by)
        .groupBy(*group_by)
        .agg(*visit_totals(steps))
    )


def funnel_rates(
    counts: DataFrame, steps: Sequence[str] = STEPS, group_by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Unpivot counts in the `funnel_counts` schema to one row per step, with conversion and drop-off percentages.

    `conversion_rate` is relative to all visits in the segment. `drop_off_pct` is relative to the previous step
    (the first step is compared with itself); it can be negative, and is null if that step has no visits.
    """
    stack_rows = (
        f"{i}, {step!r}, `{step}_visits`, `{steps[max(i - 1, 0)]}_visits`"
        for i, step in enumerate(steps)
    )
    unpivot_expr = f"stack({len(steps)}, {', '.join(stack_rows)}) AS (step_order, step, sessions, before)"
    return counts.selectExpr(*group_by, "visits", unpivot_expr).select(
        *group_by,
        "step",
        "sessions",
        rounded_ratio(["100", "sessions"], ["visits"], 2).alias("conversion_rate"),
        rounded_ratio(["100", "before - sessions"], ["before"], 2).alias(
            "drop_off_pct"
        ),
        "step_order",
    )


def funnel(
    events: DataFrame, steps: Sequence[str] = STEPS, group_by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Count visits reaching each step, with conversion and drop-off rates, per segment."""
    return funnel_rates(funnel_counts(events, steps, group_by), steps, group_by)


def sort_funnel(rates: DataFrame, group_by: Sequence[str] = SEGMENT) -> DataFrame:
    """Sort funnel rows by segment, then step order."""
    return rates.orderBy(*group_by, "step_order")


def segment_totals(events: DataFrame) -> DataFrame:
    """Count visits per segment, per source, per device and overall; `group_level` identifies the grouping set."""
    group_level = F.expr(
        "array('segment', 'source', 'device', 'all')[int(grouping_id())] AS group_level"
    )
    counts = funnel_counts(events)
    measures = [name for name in counts.columns if name not in SEGMENT]
    totals = counts.cube(*SEGMENT).agg(
        group_level, *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )
    return totals.select("group_level", *SEGMENT, *measures)


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count visits per date and segment, excluding events with a null timestamp."""
    return (
        visit_steps(events.filter("event_timestamp IS NOT NULL"))
        .groupBy("event_date", *SEGMENT)
        .agg(*visit_totals())
    )


def conversion_alerts(
    events: DataFrame, baseline_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Flag daily conversion anomalies per device, using a binomial z-score against the trailing pooled rate."""
    daily_counts = (
        visit_steps(events.filter("event_timestamp IS NOT NULL"), ["purchase"])
        .groupBy("event_date", "device")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("sum(reached_purchase) AS converted_visits"),
        )
    )
    baseline_window = (
        Window.partitionBy("device")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    stddev_expr = "sqrt(visits * baseline_rate * (1 - baseline_rate))"
    alert_expr = f"CASE WHEN z_score < -{threshold} THEN 'drop' WHEN z_score > {threshold} THEN 'spike' ELSE 'none' END"
    return (
        daily_counts.withColumn(
            "baseline_rate",
            F.sum("converted_visits").over(baseline_window)
            / F.sum("visits").over(baseline_window),
        )
        .withColumn(
            "z_score",
            F.expr(
                f"round(try_divide(converted_visits - visits * baseline_rate, {stddev_expr}), 4)"
            ),
        )
        .withColumn("alert", F.expr(alert_expr))
    )


def sample_users(events: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Return all events for about one in `one_in` users. Hashing the user ID makes the sample deterministic."""
    return events.filter(
        f"user_id IS NOT NULL AND pmod(xxhash64({seed}L, user_id), {one_in}) = 0"
    )


def estimate_funnel(sample: DataFrame, one_in: int = 10) -> DataFrame:
    """Estimate visits per segment and step by scaling up the counts from a `sample_users` sample."""
    return funnel(sample).selectExpr(
        *SEGMENT, "step", f"sessions * {one_in} AS approx_visits"
    )
