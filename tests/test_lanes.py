"""Test that co-locating users with similar products reduces recommender shuffle size without changing results."""

import random
from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.ml.recommendation import ALS

from clickloom.affinity import neighbours
from clickloom.models import factors
from clickloom.plans.scratch import materialize
from tests.comparing import assert_rows
from tests.made_up import event, events_frame
from tests.shuffling import shuffled_bytes

# Synthetic data: four groups of 30 products with random IDs. Each of 400 users views ten products from one group.
_rng = random.Random(1)
_product_ids = _rng.sample(range(10**6), 120)
PRODUCT_GROUPS = [_product_ids[start::4] for start in range(4)]
USER_PRODUCT_PAIRS = [
    (user, product)
    for user in range(400)
    for product in _rng.sample(_rng.choice(PRODUCT_GROUPS), 10)
]


def views(spark, interactions):
    rows = [
        event(f"{user}-{item}", user, "2025-03-01T10:00:00", "product_view", item)
        for user, item in interactions
    ]
    return events_frame(spark, rows)


def test_neighbour_lists_are_not_shuffled_per_user(spark):
    assert (
        0
        < shuffled_bytes(
            neighbours.recommend_from_neighbours(views(spark, USER_PRODUCT_PAIRS))
        )
        < 120 * len(USER_PRODUCT_PAIRS)
    )


def test_als_factors_are_shuffled_to_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(factors, "_MIN_CELLS_PER_BLOCK", 100)
    with mock.patch.object(ALS, "fit", autospec=True, side_effect=ALS.fit) as mock_fit:
        recommendations_df = factors.learn_recommendations(
            views(spark, USER_PRODUCT_PAIRS), date(2025, 3, 2)
        )
    als, ratings_df = mock_fit.call_args.args
    assert als.getNumItemBlocks() == 4
    assert ratings_df.selectExpr("row_no", "column_no % 4").distinct().count() == 400
    assert 0 < shuffled_bytes(recommendations_df) < 120 * 20 * 400


def test_partitioning_by_product_cluster_does_not_change_factors(spark, monkeypatch):
    monkeypatch.setattr(factors, "_MIN_CELLS_PER_BLOCK", 100)
    ratings_df = materialize(
        views(spark, USER_PRODUCT_PAIRS).selectExpr(
            "user_id AS row", "product_id AS column", "1D AS confidence"
        )
    )
    clusters_df = (
        ratings_df.filter("column % 5 > 0")
        .selectExpr("column", "int(column % 3) AS niche")
        .distinct()
    )
    baseline, clustered = (
        factors.factorize(ratings_df, 4, 2, 1.0, 7, clusters)
        for clusters in (None, clusters_df)
    )
    for expected_df, actual_df in zip(baseline, clustered):
        assert_rows(
            *(
                [(key, *vec) for key, vec in df.collect()]
                for df in (actual_df, expected_df)
            ),
            tolerance=1e-6,
        )


@pytest.mark.parametrize("spare_places", [3, 1000])
def test_popular_candidates_are_consistent_across_basket_sizes(
    spark, monkeypatch, spare_places
):
    monkeypatch.setattr(neighbours, "_SPARE_PLACES", spare_places)
    baskets = {user: range(0, 12, user) for user in range(1, 13)}
    interactions = [
        (user, product) for user, basket in baskets.items() for product in basket
    ]
    ranking = sorted(
        Counter(product for _, product in interactions).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    expected = [
        (user, product, user_count)
        for user, basket in baskets.items()
        for product, user_count in ranking[: len(basket) + 2]
        if product not in basket
    ]
    assert_rows(
        neighbours.popular_candidates(
            neighbours.user_baskets(views(spark, interactions)), 2
        ),
        expected,
    )
