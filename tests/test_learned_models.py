"""Test trained models against an exact optimum where one is defined, and on held-out data otherwise."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickloom.functions.duckdb_sql import (
    DISTINCT_EVENTS,
    IS_PRODUCT_EVENT,
    HAS_USER_AND_TIMESTAMP,
    count_event_type,
    money_or_zero,
)
from clickloom.models import factors, queries
from clickloom.models.queries import HELD_OUT_FROM
from clickloom.sessions.duckdb_sql import TIMED_SESSIONS, timed_events_sql
from clickloom.sources.shop import EVENTS, PRODUCTS
from tests.comparing import assert_rows, sql_rows
from tests.exact_ridge import ExactRidge, purchases
from tests.made_up import event, read_rows, write_shop

CUTOFF = f"DATE '{HELD_OUT_FROM}'"


@pytest.fixture(scope="module")
def altered_future(small_shop, tmp_path_factory):
    """Write a copy of the small shop dataset with the user ID replaced and revenue negated on held-out events."""
    rows = [
        (
            (row[0], 1001, *row[2:8], row[8] and -row[8])
            if row[2] and row[2].date() >= HELD_OUT_FROM
            else row
        )
        for row in read_rows(EVENTS.path(small_shop))
    ]
    return write_shop(
        tmp_path_factory.mktemp("future"),
        raw_events=rows,
        products=read_rows(PRODUCTS.path(small_shop)),
    )


def test_conversion_probabilities_match_exact_solution(spark, on_every_shop):
    def check(data_dir):
        sessions = sql_rows(
            data_dir,
            f"""SELECT session_id, converted, session_start < {CUTOFF}, device, traffic_source, ln(session_no),
                       ln(1 + sum(converted::INT) OVER (PARTITION BY user_id ORDER BY session_no) - converted::INT)
                FROM {TIMED_SESSIONS}""",
        )
        levels = list(
            {(column, row[column]) for row in sessions if row[2] for column in (3, 4)}
        )
        features = np.array(
            [
                [1, *row[5:], *(row[c] == value for c, value in levels)]
                for row in sessions
            ]
        ).reshape(len(sessions), len(levels) + 3)
        labels, is_train = (
            np.array([row[column] for row in sessions], dtype=bool) for column in (1, 2)
        )
        x = features[is_train]
        weights = np.zeros(len(levels) + 3)
        penalty = np.diag([0.0] + [1.0] * (len(levels) + 2))
        for _ in range(25 if sessions else 0):
            train_probs = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (train_probs - labels[is_train]) + penalty @ weights
            weights -= np.linalg.solve(
                x.T * (train_probs * (1 - train_probs)) @ x + penalty, gradient
            )
        probs = (1 / (1 + np.exp(-features @ weights))).tolist()
        expected = [
            (*row[:2], prob) for row, prob in zip(sessions, probs) if not row[2]
        ]
        assert_rows(
            queries.conversion_chances(spark, data_dir), expected, tolerance=1e-6
        )

    on_every_shop(check)


def test_conversion_probabilities_are_null_for_single_class_training_data(
    spark, tmp_path
):
    data_dir = write_shop(
        tmp_path,
        raw_events=[
            event("a", 1, "2025-03-01"),
            event("b", 1, "2025-04-01", "purchase"),
        ],
    )
    assert_rows(queries.conversion_chances(spark, data_dir), [("1-2", True, None)])


def test_return_probabilities_cover_all_users_seen_before_cutoff(spark, on_every_shop):
    def check(data_dir):
        actual = queries.return_chances(spark, data_dir).collect()
        expected_sql = f"""
            SELECT user_id, min({CUTOFF} - day) FILTER (day < {CUTOFF}), bool_or(day - {CUTOFF} BETWEEN 0 AND 6)
            FROM (SELECT user_id, event_timestamp::DATE AS day FROM raw_events WHERE {HAS_USER_AND_TIMESTAMP})
            GROUP BY 1 HAVING min(day) < {CUTOFF}"""
        assert_rows([row[:3] for row in actual], sql_rows(data_dir, expected_sql))
        assert all(0 <= row.return_probability <= 1 for row in actual)

    on_every_shop(check)


def test_return_probabilities_outperform_base_rate(spark, medium_shop):
    labels, probs = np.array(
        queries.return_chances(spark, medium_shop)
        .select("returned", "return_probability")
        .collect()
    ).T
    assert np.mean((probs - labels) ** 2) <= 0.9 * labels.var()


def test_challenger_scores_all_held_out_purchases(spark, on_every_shop):
    def check(data_dir):
        rows = purchases(data_dir, dated=True)
        baseline = ExactRidge(
            [row for row in rows if row.event_timestamp.date() < HELD_OUT_FROM]
        )
        held_out = {row for row in rows if row.event_timestamp.date() >= HELD_OUT_FROM}
        actual = queries.challenger_predictions(spark, data_dir).collect()
        assert_rows(
            [row[:3] for row in actual],
            [(r.event_id, r.revenue, baseline.predict(*r[1:3])) for r in held_out],
        )
        assert all(math.isfinite(row.challenger_prediction) for row in actual)

    on_every_shop(check, empty=False)


def test_challenger_outperforms_baseline(spark, medium_shop):
    mae_exprs = (
        f"avg(abs(revenue - {model}_prediction))"
        for model in ("challenger", "baseline")
    )
    challenger_mae, baseline_mae = (
        queries.challenger_predictions(spark, medium_shop)
        .selectExpr(*mae_exprs)
        .first()
    )
    assert challenger_mae < 0.9 * baseline_mae


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.return_chances, ["user_id", "return_probability"]),
        (queries.challenger_predictions, ["event_id", "challenger_prediction"]),
    ],
    ids=["return", "challenger"],
)
def test_held_out_data_does_not_leak_into_model(
    spark, small_shop, altered_future, query, columns
):
    assert_rows(
        query(spark, altered_future).select(*columns),
        query(spark, small_shop).select(*columns),
    )


def get_interacted_products(data_dir, comparison_op):
    products_by_user = defaultdict(set)
    predicate = f"{IS_PRODUCT_EVENT} AND {HAS_USER_AND_TIMESTAMP} AND event_timestamp {comparison_op} {CUTOFF}"
    for user, product in sql_rows(
        data_dir, f"SELECT user_id, product_id FROM raw_events WHERE {predicate}"
    ):
        products_by_user[user].add(product)
    return products_by_user


def test_recommends_up_to_ten_unseen_products_per_user(spark, on_every_shop):
    def check(data_dir):
        history = get_interacted_products(data_dir, "<")
        recs_by_user = defaultdict(list)
        for row in sorted(queries.learned_recommendations(spark, data_dir).collect()):
            recs_by_user[row.user_id].append(row)
        assert set(recs_by_user) <= set(history)
        for user, seen in history.items():
            unseen = set().union(*history.values()) - seen
            assert [row.rec_rank for row in recs_by_user[user]] == list(
                range(1, min(10, len(unseen)) + 1)
            )
            assert len(unseen & {row.product_id for row in recs_by_user[user]}) == len(
                recs_by_user[user]
            )
            scores = [row.score for row in recs_by_user[user]]
            assert scores == sorted(scores, reverse=True) and all(
                map(math.isfinite, scores)
            )

    on_every_shop(check)


def test_recommendations_outperform_popularity_baseline(spark, medium_shop):
    history = get_interacted_products(medium_shop, "<")
    held_out = get_interacted_products(medium_shop, ">=")
    user_counts = Counter(
        product for products in history.values() for product in products
    )
    ranking = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline_hits = sum(
        len(held_out[user].intersection([p for p in ranking if p not in seen][:10]))
        for user, seen in history.items()
    )
    hits = sum(
        row.product_id in held_out[row.user_id]
        for row in queries.learned_recommendations(spark, medium_shop).collect()
    )
    assert hits > 1.5 * baseline_hits
    backtest = {
        row.recommender: row
        for row in queries.recommender_backtest(spark, medium_shop).collect()
    }
    assert (backtest["popular"].users, backtest["popular"].recommendations) == (
        len(history),
        10 * len(history),
    )
    assert (backtest["popular"].hits, backtest["learned"].hits) == (
        baseline_hits,
        pytest.approx(hits, abs=2),
    )
    assert backtest["neighbours"].hits > baseline_hits


def test_products_cooccurring_in_held_out_sessions_have_similar_embeddings(
    spark, medium_shop
):
    train_df = EVENTS.read(spark, medium_shop).filter(f"event_timestamp < {CUTOFF}")
    vectors = {
        row.product_id: np.array(row.embedding)
        for row in factors.embed_products(train_df).collect()
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    pairs = sql_rows(
        medium_shop,
        f"""WITH later AS (SELECT * FROM {timed_events_sql()} WHERE {IS_PRODUCT_EVENT} AND event_timestamp >= {CUTOFF})
            SELECT DISTINCT a.product_id, b.product_id
            FROM later a JOIN later b ON a.session_id = b.session_id AND a.product_id < b.product_id""",
    )
    matrix = np.array(list(vectors.values()))
    ranks = [
        np.mean(matrix @ vectors[a] < vectors[b] @ vectors[a])
        for a, b in pairs
        if a in vectors and b in vectors
    ]
    assert np.mean(ranks) > 0.75


def test_products_with_session_context_have_unit_norm_embeddings(spark, on_every_shop):
    def check(data_dir):
        context_counts_sql = f"""
            SELECT product, count(*) FROM (
                SELECT unnest([product_id, prior]) AS product FROM (
                    SELECT product_id, lag(product_id) OVER (PARTITION BY session_id ORDER BY place) AS prior
                    FROM {timed_events_sql()} WHERE {IS_PRODUCT_EVENT})
                WHERE product_id <> prior)
            GROUP BY 1"""
        actual = queries.product_embeddings(spark, data_dir).collect()
        assert_rows([row[:2] for row in actual], sql_rows(data_dir, context_counts_sql))
        assert all(
            math.hypot(*row.embedding) == pytest.approx(1, abs=1e-5) for row in actual
        )

    on_every_shop(check)


def assert_valid_segments(spark, data_dir):
    rows = sorted(queries.user_segments(spark, data_dir).collect())
    activity_sql = f"""SELECT user_id, count(DISTINCT event_timestamp::DATE), {count_event_type("product_view")},
                          {count_event_type("add_to_cart")}, {count_event_type("purchase")}, {money_or_zero("sum(revenue)")}
                   FROM {DISTINCT_EVENTS} WHERE user_id IS NOT NULL GROUP BY 1"""
    assert_rows([row[:6] for row in rows], sql_rows(data_dir, activity_sql))
    if not rows:
        return
    log_values = np.log1p(np.array([row[1:6] for row in rows], dtype=float).clip(0))
    points = (log_values - log_values.mean(axis=0)) / np.where(
        np.ptp(log_values, axis=0), log_values.std(axis=0), np.inf
    )
    labels = np.array([row.segment - 1 for row in rows])
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == min(5, len(np.unique(log_values, axis=0))) and sizes == sorted(
        sizes, reverse=True
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(sizes))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    quintiles = np.array_split(points[np.argsort(points.sum(axis=1), kind="stable")], 5)
    assert (
        assigned_distances.sum()
        <= sum(((q - q.mean(axis=0)) ** 2).sum() for q in quintiles if len(q)) + 1e-9
    )


def test_segments_converge_with_inertia_no_worse_than_activity_quintiles(
    spark, on_every_shop
):
    on_every_shop(lambda data_dir: assert_valid_segments(spark, data_dir))


@pytest.mark.parametrize(
    "views",
    [[1], [1] * 30 + [2, 3], [1] * 40 + [2, 3, 4, 9]],
    ids=["one", "three", "five"],
)
def test_segments_when_most_users_have_identical_features(spark, tmp_path, views):
    rows = [
        event(f"{user}-{n}", user, None, "product_view")
        for user, count in enumerate(views)
        for n in range(count)
    ]
    assert_valid_segments(spark, write_shop(tmp_path, raw_events=rows))
