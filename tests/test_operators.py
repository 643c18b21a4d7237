"""Test generic operators against brute-force results, using small size limits so groups span chunks and tiles."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.functions.ratios import ratio_sort_key, rounded_ratio
from clickloom.operators import graph, ordered, pairs, skew
from clickloom.operators.joins import look_up
from clickloom.schemas import schema_of
from clickloom.sources.tables import create_local_table
from tests.comparing import assert_rows


def create_long_df(spark, rows, *columns):
    return create_local_table(spark, rows, schema_of(**dict.fromkeys(columns, "long")))


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def baskets(rng):
    """Return many small baskets and four large, overlapping ones."""
    sizes = [24, 22, 20, 12, *(rng.randint(1, 4) for _ in range(60))]
    return {
        basket_id: sorted(rng.sample(range(30 if size > 4 else 14), size))
        for basket_id, size in enumerate(sizes)
    }


def create_basket_items_df(spark, baskets):
    return create_long_df(
        spark,
        [(basket, item) for basket, items in baskets.items() for item in items],
        "basket",
        "item",
    )


def count_itemsets(baskets, size):
    return Counter(
        itemset
        for items in baskets.values()
        for itemset in combinations(sorted(items), size)
    )


def test_running_total_and_previous_value_carry_across_chunks(spark, rng):
    rows = [
        (rng.choice([1, 1, 1, 1, 2, None]), ts, ts if rng.random() < 0.02 else None)
        for ts in range(400)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        total, previous = 0, None
        for key, ts, value in group_rows:
            total += ts
            expected.append((key, ts, value, total, previous))
            previous = previous if value is None else value
    totals_df = ordered.with_running_total(
        create_long_df(spark, rows, "key", "at", "value"),
        ["key"],
        ["at"],
        "at",
        "total",
    )
    assert len(totals_df.inputFiles()) > 2
    assert_rows(
        ordered.with_previous(totals_df, ["key"], ["at"], "value", "previous"), expected
    )


def test_row_number_without_partition_keys(spark):
    numbered_df = ordered.with_row_number(spark.range(500), [], [F.desc("id")], "place")
    assert_rows(numbered_df, [(value, 500 - value) for value in range(500)])


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_returns_nearest_row_including_exact_matches(spark, rng, forward):
    left_rows = [
        (row_id, rng.choice([1, 1, 1, 2, 3]), rng.randrange(40))
        for row_id in range(300)
    ]
    right_rows = [(key, since) for key in (1, 2) for since in rng.sample(range(40), 5)]

    def find_nearest(key, ts):
        candidates = [
            since
            for right_key, since in right_rows
            if right_key == key and (since >= ts if forward else since <= ts)
        ]
        return (min if forward else max)(candidates, default=None)

    left_df = create_long_df(spark, left_rows, "id", "key", "at")
    right_df = create_long_df(spark, right_rows, "key", "since")
    joined_df = ordered.as_of_join(
        left_df, right_df, ["key"], "at", "since", "entry", forward
    )
    assert_rows(
        joined_df.select("id", "entry.since"),
        [(row_id, find_nearest(key, ts)) for row_id, key, ts in left_rows],
    )


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    repeated_df = ordered.repeat_rows(
        create_long_df(spark, [(1, 1), (2, 10), (3, 401)], "id", "times"),
        "times",
        "copy",
        block=10,
    )
    assert_rows(
        repeated_df,
        [
            (row_id, times, copy)
            for row_id, times in [(1, 1), (2, 10), (3, 401)]
            for copy in range(times)
        ],
    )
    assert (
        repeated_df.filter("id = 3").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_skew_detection_flags_only_hot_key_bucket(spark):
    df = spark.range(600_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    assert skew.crowded(df, "id") is None
    assert 200_000 <= df.filter(skew.crowded(df, "key")).count() < 200_100


def test_salted_null_key_does_not_match_lookup_key(spark):
    df = create_long_df(spark, [(1, None), (2, 5)], "id", "key")
    lookup_df = df.selectExpr("coalesce(key, xxhash64(id)) AS key", "id AS found")
    assert_rows(look_up(df, lookup_df, "key", "id"), [(1, None, None), (2, 5, 2)])


def test_tiling_generates_each_pair_exactly_once(spark, baskets):
    expected = [
        (basket, *pair)
        for basket, items in baskets.items()
        for pair in combinations(items, 2)
    ]
    assert_rows(
        pairs.pairs_within_baskets(
            create_basket_items_df(spark, baskets), ["basket"], "item", side=4
        ),
        expected,
    )


def test_large_basket_pairs_are_spread_across_partitions(spark):
    pairs_df = pairs.pairs_within_baskets(
        create_basket_items_df(spark, {0: range(300)}), ["basket"], "item", side=16
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 299 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_pair_count_changes_equal_new_minus_old_counts(spark, baskets, rng):
    new_baskets = {
        basket: set(items) ^ set(rng.sample(range(16), rng.choice([0, 1, 3])))
        for basket, items in baskets.items()
    }
    rows = [
        (b, item, item in baskets[b], item in new_baskets[b])
        for b in baskets
        for item in new_baskets[b].union(baskets[b])
    ]
    membership_df = create_local_table(
        spark,
        rows,
        schema_of(basket="long", item="long", existed="boolean", exists="boolean"),
    )
    deltas = count_itemsets(new_baskets, 2)
    deltas.subtract(count_itemsets(baskets, 2))
    expected = [(*pair, delta) for pair, delta in deltas.items() if delta]
    assert_rows(
        pairs.pair_count_changes(membership_df, "basket", "item", side=4), expected
    )


@pytest.mark.parametrize(("min_baskets", "side"), [(3, 8), (2, 1), (5, 8)])
def test_frequent_itemsets_are_exact_without_expanding_large_baskets(
    spark, baskets, min_baskets, side
):
    baskets |= {100 + i: [i % 7, 20 + i % 3] for i in range(30)}
    supports = count_itemsets(baskets, 1)
    levels = pairs.frequent_sets(
        create_basket_items_df(spark, baskets), "basket", "item", min_baskets, 3, side
    )
    for size, itemsets_df in enumerate(levels, start=2):
        frequent = {
            itemset: count
            for itemset, count in count_itemsets(baskets, size).items()
            if count >= min_baskets
        }
        assert_rows(
            itemsets_df,
            [
                (*itemset, *(supports[(item,)] for item in itemset), n)
                for itemset, n in frequent.items()
            ],
        )


def test_connected_components_on_chain_star_and_single_edge(spark):
    edges = (
        [(n, n + 1) for n in range(-5, 120)]
        + [(1000, n) for n in range(900, 950)]
        + [(2**63 - 1, -(2**63))]
    )
    expected = [(n, -5) for n in range(-5, 121)] + [
        (n, 900) for n in [1000, *range(900, 950)]
    ]
    expected += [(node, -(2**63)) for node in edges[-1]]
    assert_rows(
        graph.connected_components(create_long_df(spark, edges, "source", "target")),
        expected,
    )


def test_label_propagation_is_synchronous_and_unaffected_by_salting(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(skew, "CROWD_ROWS", 4)
    edges = rng.sample(list(combinations(range(40), 2)), 60)
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a] |= {a, b}
        adjacency[b] |= {a, b}
    labels = {node: node for node in adjacency}
    for _ in range(3):
        label_counts = {
            node: Counter(labels[neighbour] for neighbour in adjacency[node])
            for node in adjacency
        }
        labels = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in label_counts.items()
        }
    assert_rows(
        graph.propagate_labels(create_long_df(spark, edges, "source", "target"), 3),
        labels.items(),
    )


def compute_exact_page_rank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, np.ones(len(nodes))
    )
    return list(
        zip(
            nodes,
            weights.sum(axis=0).astype(int).tolist(),
            (scores / scores.sum()).tolist(),
        )
    )


def test_page_rank_with_dangling_nodes_sources_and_cycle(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (4, 1, 2),
        (4, 5, 9),
        (5, 6, 1),
        (6, 5, 1),
        (7, 8, 1),
    ]
    assert_rows(
        graph.page_rank(
            create_long_df(spark, edges, "source", "target", "weight"), 0.7
        ),
        compute_exact_page_rank(edges, 0.7),
        1e-8,
    )


def test_rounded_ratio_is_exact_beyond_bigint_range(spark):
    rows = [
        (201, 1, 200),
        (-201, 1, 200),
        (1, 1, 3),
        (-1, 1, 1000),
        (5, 1, 0),
        (201 * 10**15, 10**9, 2 * 10**18),
    ]

    def compute_expected(a, b, c):
        hundredths = abs(Fraction(100 * a * b, c)) + Fraction(1, 2)
        return (-1 if a < 0 else 1) * int(hundredths) / 100

    ratios_df = create_long_df(spark, rows, "a", "b", "c").select(
        "*", rounded_ratio(["a", "b"], ["c"], 2)
    )
    assert_rows(
        ratios_df,
        [(*row, compute_expected(*row) if row[2] else None) for row in rows],
        tolerance=0,
    )


def test_ratio_sort_key_orders_fractions_beyond_double_precision(spark):
    rows = [(10**11 - 1, 10**11), (10**11, 10**11 + 1)]
    assert rows[0][0] / rows[0][1] == rows[1][0] / rows[1][1]
    lower, higher = (
        row[0]
        for row in create_long_df(spark, rows, "a", "b")
        .select(ratio_sort_key("a", "b"))
        .collect()
    )
    assert lower < higher
