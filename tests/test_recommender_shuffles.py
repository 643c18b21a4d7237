"""Test shuffle volume and reuse of intermediate results in the recommenders."""

from datetime import date
from unittest import mock

from pyspark.sql import functions as F

from clickloom.affinity import neighbours
from clickloom.models.backtest import backtest_recommenders
from tests.comparing import assert_rows
from tests.made_up import event, events_frame
from tests.shuffling import shuffled_rows

# Each of 20 users views all but one of 20 products. One extra user views a product that no one else does.
USER_PRODUCT_PAIRS = [
    (user, product) for user in range(20) for product in range(20) if user != product
] + [(99, 99)]
VIEW_EVENTS = [
    event(f"{user}-{product}", user, "2025-03-01T10:00:00", "product_view", product)
    for user, product in USER_PRODUCT_PAIRS
]
EXPECTED = [(user, 1, user, 19 * 18) for user in range(20)]


def test_neighbour_lists_are_shuffled_before_explode(spark):
    views = VIEW_EVENTS + [
        event(f"one{user}", user, "2025-03-01T10:00:00", "product_view", 0)
        for user in range(100, 1100)
    ]
    recommendations_df = neighbours.recommend_from_neighbours(
        events_frame(spark, views)
    )
    assert_rows(
        recommendations_df,
        EXPECTED
        + [(user, n, n, 18) for user in range(100, 1100) for n in range(1, 11)],
    )
    assert 0 < shuffled_rows(recommendations_df) < 3 * len(views)


def test_skew_handling_preserves_recommendations(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "crowded", lambda *args: F.expr("user_id % 2 = 1"))
    assert_rows(
        neighbours.recommend_from_neighbours(events_frame(spark, VIEW_EVENTS)), EXPECTED
    )


def test_backtest_computes_frequent_itemsets_once(spark):
    events_df = events_frame(
        spark, [*VIEW_EVENTS, event("later", 3, "2025-03-05T10:00:00", "purchase", 3)]
    )
    with mock.patch.object(
        neighbours, "frequent_sets", wraps=neighbours.frequent_sets
    ) as frequent_sets_spy:
        scores_df = backtest_recommenders(events_df, date(2025, 3, 2))
    assert_rows(
        scores_df.select("recommender", "hits"),
        [("popular", 1), ("neighbours", 1), ("learned", 1)],
    )
    assert frequent_sets_spy.call_count == 1
