"""Funnels over inactivity-based sessions, each attributed to its first-touch source and device."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import elapsed_seconds
from clickloom.functions.events import SEGMENT, STEP_COUNTS, STEPS
from clickloom.funnels.visits import funnel_rates
from clickloom.sessions import cutting
from clickloom.sessions.cutting import DEFAULT_GAP_MINUTES, SESSION_KEY


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Count sessions reaching each step in any order, with conversion and drop-off rates, per segment."""
    step_counts = (
        F.expr(f"count_if({column} > 0) AS {step}_visits")
        for step, column in STEP_COUNTS.items()
    )
    return funnel_rates(
        sessions.groupBy(*SEGMENT).agg(F.expr("count(*) AS visits"), *step_counts)
    )


def ordered_funnel(
    events: DataFrame,
    steps: Sequence[str] = STEPS,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Count sessions reaching each step in order, with the mean seconds between consecutive steps, per segment.

    A session reaches a step at its first event of that type after reaching the previous step. The session's next
    expected step is unknown when a slot is aggregated, but there is only one possible state per step. Progress is
    therefore precomputed per slot for every starting step, so the session aggregation scans slots instead of events.
    """
    step_indices = range(len(steps))
    step_times = (
        ", ".join(
            f"min(IF(advances_{s}_{i}, event_timestamp, NULL))"
            for i in step_indices[s:]
        )
        for s in step_indices
    )
    progress = F.expr(
        f"array({', '.join(f'array({times})' for times in step_times)}) AS progress"
    )
    slots = cutting.aggregate_slots(
        _with_step_progress_flags(events, steps, gap_minutes),
        cutting.first_touch(),
        progress,
    )
    reached_times_expr = f"""aggregate(
        sort_array(collect_list(struct(slot, progress))),
        CAST(array() AS ARRAY<TIMESTAMP_NTZ>),
        (done, next) -> IF(size(done) = {len(steps)}, done, done || array_compact(next.progress[size(done)])))"""
    sessions = (
        cutting.number_sessions(slots, gap_minutes)
        .groupBy(*SESSION_KEY)
        .agg(
            F.expr("min(first_touch) AS first_touch"),
            F.expr(f"{reached_times_expr} AS reached"),
        )
        .selectExpr(
            "first_touch", *(f"get(reached, {i}) AS at_{i}" for i in step_indices)
        )
    )
    totals = sessions.groupBy(*(f"first_touch.{name}" for name in SEGMENT)).agg(
        F.expr("count(*) AS total_sessions"),
        *(F.expr(f"count(at_{i}) AS sessions_{i}") for i in step_indices),
        *(
            F.avg(elapsed_seconds(f"at_{i - 1}", f"at_{i}")).alias(f"seconds_{i}")
            for i in step_indices[1:]
        ),
    )
    stack_rows = (
        f"{step!r}, {i}, total_sessions, sessions_{i}, {f'seconds_{i}' if i else 'double(NULL)'}"
        for i, step in enumerate(steps)
    )
    return totals.selectExpr(
        *SEGMENT,
        f"stack({len(steps)}, {', '.join(stack_rows)}) AS (step, step_order, total_sessions, sessions, avg_seconds)",
    )


def _with_step_progress_flags(
    events: DataFrame, steps: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Add `advances_<s>_<i>` flags, true for a step i event preceded in its slot by steps s to i - 1, in order."""
    is_step = [F.expr(f"event_type = {step!r}") for step in steps]
    preceding_window = cutting.slot_window().rowsBetween(Window.unboundedPreceding, -1)
    df = cutting.distinct_slotted_events(events, gap_minutes, "event_type", *SEGMENT)
    df = df.withColumns(
        {f"advances_{s}_{s}": condition for s, condition in enumerate(is_step)}
    )
    for offset in range(1, len(steps)):
        df = df.withColumns(
            {
                f"advances_{s}_{i}": is_step[i]
                & F.max(f"advances_{s}_{i - 1}").over(preceding_window)
                for s, i in enumerate(range(offset, len(steps)))
            }
        )
    return df
