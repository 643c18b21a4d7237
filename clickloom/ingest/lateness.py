"""Event lateness metrics, and the data a streaming job would lose at a given watermark horizon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.ingest.lines import event_times
from clickloom.operators.ordered import with_preceding_aggregates
from clickloom.plans.scratch import materialize

# From a minute to a week.
HORIZON_MINUTES = (1, 10, 30, 60, 180, 1440, 4320, 10080)


def lateness_by_horizon(
    lines: DataFrame, horizons: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Compute lateness counts per horizon over the JSON lines that have an event id and a timestamp.

    `delayed_lines`: lines received more than the horizon after their event time.
    `lagging_lines`: lines more than the horizon behind the latest event time seen earlier, which a watermark drops.
    `lost_events`: events that have only lagging lines.
    `missed_repeats`: duplicates received more than the horizon after their event's first line, by which time the
    deduplication state would have expired.
    """
    arrivals = materialize(
        event_times(lines).groupBy("event_id", "received_at", "event_timestamp").count()
    )
    max_event_times = arrivals.groupBy("received_at").agg(
        F.expr("max(event_timestamp) AS latest")
    )
    watermarks = with_preceding_aggregates(
        max_event_times, [], ["received_at"], watermark=("max", "latest")
    )
    first_arrivals = materialize(
        arrivals.groupBy("event_id").agg(F.expr("min(received_at) AS first_received"))
    )
    durations = (
        arrivals.join(watermarks, "received_at")
        .join(first_arrivals, "event_id")
        .selectExpr(
            "event_id",
            "count",
            "received_at - event_timestamp AS delay",
            "coalesce(watermark, event_timestamp) - event_timestamp AS lag",
            "received_at - first_received AS repeat_after",
        )
    )

    def count_exceeded_horizons(duration_col: str) -> Column:
        """Count the horizons a duration exceeds, so lines can be aggregated before expanding to a row per horizon."""
        return F.expr(
            " + ".join(
                f"int({duration_col} > INTERVAL {minutes} MINUTES)"
                for minutes in horizons
            )
        )

    bucket_cols = (
        count_exceeded_horizons(name).alias(name)
        for name in ("delay", "lag", "repeat_after")
    )
    bucketed = materialize(durations.select("event_id", "count", *bucket_cols))
    line_counts = bucketed.groupBy("delay", "lag", "repeat_after").agg(
        F.expr("sum(count) AS lines")
    )
    min_lags = bucketed.groupBy("event_id").agg(F.expr("min(lag) AS lag"))
    counts = line_counts.unionByName(
        min_lags.groupBy("lag").agg(F.expr("count(*) AS events")),
        allowMissingColumns=True,
    )

    def build_row_sql(index: int, minutes: int) -> str:
        metrics = {
            "total_lines": ("lines", "true"),
            "delayed_lines": ("lines", f"delay > {index}"),
            "lagging_lines": ("lines", f"lag > {index}"),
            "lost_events": ("events", f"lag > {index}"),
            "missed_repeats": ("lines", f"repeat_after > {index}"),
        }
        sums = (
            f"coalesce(sum(IF({condition}, {col}, 0)), 0) AS {name}"
            for name, (col, condition) in metrics.items()
        )
        return f"struct({minutes} AS horizon_minutes, {', '.join(sums)})"

    rows_sql = ", ".join(
        build_row_sql(index, minutes) for index, minutes in enumerate(sorted(horizons))
    )
    return counts.agg(F.expr(f"array({rows_sql}) AS horizons")).select(
        F.inline("horizons")
    )
