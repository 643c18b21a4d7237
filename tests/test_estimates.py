"""Test sketches, sampling and fixed-point algorithms against exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from clickloom.affinity import queries as affinity
from clickloom.audience import queries as audience
from clickloom.audience import reach
from clickloom.audience.attribution import markov_attribution
from clickloom.functions.duckdb_sql import HAS_USER_AND_TIMESTAMP
from clickloom.funnels.duckdb_sql import FUNNEL
from clickloom.funnels.jobs import sample_funnel
from clickloom.funnels.visits import sample_users
from clickloom.sessions import queries as sessions
from clickloom.sessions.cutting import timed_sessions
from clickloom.sessions.duckdb_sql import TIMED_SESSIONS, timed_events_sql
from clickloom.sources.shop import EVENTS
from tests.comparing import assert_rows, sql_rows
from tests.made_up import event, events_frame, read_rows, write_shop
from tests.test_operators import compute_exact_page_rank


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_reach_is_within_tolerance_for_every_period(spark, on_every_shop):
    def check(data_dir):
        starts = {
            "day": "event_timestamp::DATE",
            "week": "date_trunc('week', event_timestamp)::DATE",
            "all": "NULL",
        }
        exact_sql = " UNION ALL ".join(
            f"SELECT '{period}', {start}, traffic_source, count(*), count(DISTINCT user_id)"
            f" FROM raw_events WHERE {HAS_USER_AND_TIMESTAMP} GROUP BY ALL"
            for period, start in starts.items()
        )
        expected = {row[:4]: row[4] for row in sql_rows(data_dir, exact_sql)}
        actual = {
            row[:4]: row.approx_users
            for row in audience.approximate_reach(spark, data_dir).collect()
        }
        assert actual == pytest.approx(expected, rel=0.05, abs=2)

    on_every_shop(check)


def test_audience_overlap_covers_all_source_pairs(spark, on_every_shop):
    def check(data_dir):
        users = defaultdict(set)
        for source, user in sql_rows(
            data_dir, "SELECT traffic_source, user_id FROM raw_events"
        ):
            if source is not None and user is not None:
                users[source].add(user)
        expected = [
            (a, b, len(users[a] | users[b]), len(users[a] & users[b]))
            for a, b in combinations(sorted(users), 2)
        ]
        assert_rows(audience.audience_overlap(spark, data_dir), expected)

    on_every_shop(check)


def test_sketches_remain_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "IF(id < 300000, id, id - 100000) AS user_id",
        "IF(id < 300000, 'a', 'b') AS traffic_source",
        "TIMESTAMP_NTZ '2025-03-03' + INTERVAL 1 DAY * (id % 3) AS event_timestamp",
    )
    assert reach.audience_overlap(events_df).first()[2:] == pytest.approx(
        (500_000, 100_000), abs=15_000
    )
    for row in reach.reach_by_period(reach.daily_sketches(events_df)).collect():
        assert row.approx_users == pytest.approx(row.total_events, rel=0.03)


def test_session_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    metrics = ["duration_seconds", "total_events", "session_revenue"]
    values = defaultdict(list)
    for device, *metric_values in sql_rows(
        data_dir, f"SELECT device, {', '.join(metrics)} FROM {TIMED_SESSIONS}"
    ):
        for metric, value in zip(metrics, metric_values):
            values[device, metric].append(float(value or 0))
    actual = sessions.approximate_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:4] for row in actual],
        [(*key, p, len(values[key])) for key in values for p in (25, 50, 75, 90, 99)],
    )
    for device, metric, percentile, size, estimate in actual:
        group = np.array(values[device, metric])
        assert estimate in group
        assert (group < estimate).sum() <= size * (percentile + 0.5) / 100 + 1
        assert (group <= estimate).sum() >= size * (percentile - 0.5) / 100 - 1


def test_user_sampling_keeps_full_histories_and_scales_funnel_counts(
    spark, data_dir, tmp_path
):
    estimate_df = sample_funnel(
        spark, EVENTS.path(data_dir), f"{tmp_path}/sample"
    ).table
    sample = read_rows(tmp_path / "sample")
    sampled_users = {row[1] for row in sample}
    assert None not in sampled_users
    assert_rows(
        sample,
        [row for row in read_rows(EVENTS.path(data_dir)) if row[1] in sampled_users],
    )
    scaled_funnel_sql = (
        f"SELECT traffic_source, device, step, 10 * sessions FROM ({FUNNEL})"
    )
    assert_rows(
        estimate_df,
        sql_rows(write_shop(tmp_path / "shop", raw_events=sample), scaled_funnel_sql),
    )
    assert sample_users(
        spark.range(0, 10**6, 10).toDF("user_id")
    ).count() == pytest.approx(10_000, rel=0.04)


def test_product_pagerank_matches_exact_solution(spark, on_every_shop):
    def check(data_dir):
        edges_sql = f"""
            SELECT source, product_id, count(*) FROM (
                SELECT product_id, lag(product_id) OVER (PARTITION BY session_id ORDER BY place) AS source
                FROM {timed_events_sql()} WHERE event_type = 'product_view' AND product_id IS NOT NULL)
            WHERE source <> product_id GROUP BY ALL"""
        assert_rows(
            affinity.product_pagerank(spark, data_dir),
            compute_exact_page_rank(sql_rows(data_dir, edges_sql)),
            1e-8,
        )

    on_every_shop(check)


def compute_removal_effects(data_dir):
    """Compute each channel's removal effect by solving the Markov chain without that channel."""
    session_rows = sql_rows(
        data_dir,
        f"SELECT user_id, traffic_source, converted FROM {TIMED_SESSIONS} ORDER BY user_id, session_no",
    )
    counts = Counter(source for _, source, _ in session_rows)
    channels = list(counts)
    starts = np.zeros(len(counts))
    conversion_rates = np.zeros(len(counts))
    transitions = np.zeros((len(counts), len(counts)))
    for previous, (user, source, converted) in zip([None, *session_rows], session_rows):
        conversion_rates[channels.index(source)] += converted / counts[source]
        if previous is None or previous[0] != user or previous[2]:
            starts[channels.index(source)] += 1
        else:
            transitions[channels.index(previous[1]), channels.index(source)] += (
                1 / counts[previous[1]]
            )

    def compute_conversions(mask):
        return float(
            starts
            * mask
            @ np.linalg.solve(
                np.eye(len(counts)) - transitions * mask, conversion_rates
            )
        )

    effects = [
        1 - compute_conversions(1 - removed) / compute_conversions(1)
        for removed in np.eye(len(counts))
    ]
    return [
        (source, counts[source], effect, effect / sum(effects))
        for source, effect in zip(channels, effects)
    ]


def test_markov_attribution_matches_exact_removal_effects(spark, on_every_shop):
    on_every_shop(
        lambda data_dir: assert_rows(
            audience.markov_attribution(spark, data_dir),
            compute_removal_effects(data_dir),
        )
    )


@pytest.mark.parametrize("hubs", [0, 3])
def test_markov_attribution_with_too_many_channels_for_one_matrix(
    spark, awkward_shop, hubs
):
    actual_df = markov_attribution(
        timed_sessions(EVENTS.read(spark, awkward_shop)), hubs
    )
    assert_rows(actual_df, compute_removal_effects(awkward_shop))


def test_removal_effects_are_null_without_conversions(spark):
    actual_df = markov_attribution(
        timed_sessions(events_frame(spark, [event("a", 1, "2025-03-01")]))
    )
    assert_rows(actual_df, [("mail", 1, None, None)])
