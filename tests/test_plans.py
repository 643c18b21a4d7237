"""Test physical plan properties that affect query scalability."""

import re

import pytest

from clickloom.affinity import queries as affinity
from clickloom.audience import queries as audience
from clickloom.funnels import queries as funnels
from clickloom.models import queries as models
from clickloom.sessions import queries as sessions


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (sessions.sessions, 1, 2),
        (sessions.gap_comparison, 1, 3),
        (funnels.funnel_counts, 1, 2),
        (funnels.ordered_funnel, 1, 3),
        (audience.rolling_active_users, 1, 4),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_expected_scan_and_shuffle_counts(
    spark, small_shop, query, scans, shuffles
):
    """Check the final plan only. Sessions and the ordered funnel also pre-scan the key columns to detect skew."""
    plan = get_executed_plan(query(spark, small_shop))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (scans, shuffles)


def test_events_are_preaggregated_by_slot_before_shuffle(spark, small_shop):
    bottom_up_lines = get_executed_plan(
        sessions.sessions(spark, small_shop)
    ).splitlines()[::-1]
    steps = re.findall(
        r"partial_min|hashpartitioning\([^)]*", "\n".join(bottom_up_lines)
    )
    first_shuffle = next(step for step in steps if step != "partial_min")
    assert steps[0] == "partial_min" and "slot" in first_shuffle


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_shop):
    plan = get_executed_plan(models.training_set(spark, small_shop))
    assert "EqualTo(event_type,purchase)" in plan
    assert "event_id" not in plan


@pytest.mark.parametrize("query", [affinity.pair_counts, affinity.product_support])
def test_affinity_queries_avoid_cross_joins_and_python_udfs(spark, small_shop, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_executed_plan(query(spark, small_shop)),
    )
