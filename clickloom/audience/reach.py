"""Approximate audience sizes using small mergeable sketches, which avoid shuffling distinct user IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import event_date, timed_user_events
from clickloom.operators.pairs import pairs_within_baskets
from clickloom.plans.scratch import materialize

# Sketches have 2^14 slots, for a standard error of about 0.8%.
SKETCH_BITS = 14


def daily_sketches(events: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of user IDs per date and traffic source."""
    return (
        timed_user_events(events)
        .groupBy(event_date(), "traffic_source")
        .agg(
            F.expr("count(*) AS total_events"),
            F.expr(f"hll_sketch_agg(user_id, {sketch_bits}) AS users"),
        )
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated users per source by `day`, `week` and `all` time."""
    periods_expr = "stack(3, 'day', event_date, 'week', trunc(event_date, 'week'), 'all', NULL) AS (period, period_start)"
    return (
        sketches.selectExpr(periods_expr, "traffic_source", "total_events", "users")
        .groupBy("period", "period_start", "traffic_source")
        .agg(
            F.expr("sum(total_events) AS total_events"),
            F.expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
        )
    )


def audience_overlap(events: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of traffic sources using theta sketches.

    All sources share one basket key so that every pair is generated. Their sketches are replicated to the
    basket's tiles as part of each item.
    """
    source_sketches = materialize(
        events.filter("user_id IS NOT NULL AND traffic_source IS NOT NULL")
        .groupBy("traffic_source")
        .agg(
            F.expr(f"theta_sketch_agg(user_id, {sketch_bits}) AS users"),
            F.expr("0 AS shop"),
        )
    )
    return (
        pairs_within_baskets(source_sketches, ["shop"], "struct(traffic_source, users)")
        .selectExpr(
            "a.traffic_source AS source_a",
            "b.traffic_source AS source_b",
            f"theta_sketch_estimate(theta_union(a.users, b.users, {sketch_bits})) AS approx_union",
            "theta_sketch_estimate(theta_intersection(a.users, b.users)) AS approx_common",
        )
        .withColumn("approx_common", F.least("approx_common", "approx_union"))
    )
