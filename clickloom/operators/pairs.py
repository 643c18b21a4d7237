"""Item co-occurrence within baskets, without requiring any task to hold or self-join a whole basket.

When every co-occurring pair is needed, the join is split into tiles of bounded size that are distributed
across the cluster. When only frequent itemsets are needed, `frequent_sets` skips most of that work for the 63
largest baskets. Both are exact: no basket is capped, sampled or dropped.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.plans.scratch import materialize

# Approximate number of rows per tile from each side of the join.
TILE_SIDE = 256
# Target number of input or output rows per task, and the maximum number of tasks per stage.
_ROWS_PER_TASK = 4_000_000
_MAX_TASKS = 200_000
# The largest baskets are tracked in a bitmask stored as one non-negative bigint.
_MAX_LARGE_BASKETS = 63


def tiled_join(
    left: DataFrame, right: DataFrame, basket: Sequence[str], side: int = TILE_SIDE
) -> DataFrame:
    """Perform a many-to-many inner join on `basket`. Both inputs are read more than once, so materialize them."""
    tagged_keys = left.selectExpr(*basket, "true AS _is_left").union(
        right.selectExpr(*basket, "false")
    )
    basket_sizes = tagged_keys.groupBy(*basket).agg(
        F.expr("count_if(_is_left) AS _left"),
        F.expr("count_if(NOT _is_left) AS _right"),
    )
    return _join_in_tiles(left, right, basket, basket_sizes, side).drop(
        "_row", "_column"
    )


def pairs_within_baskets(
    items: DataFrame, basket: Sequence[str], item: str, side: int = TILE_SIDE
) -> DataFrame:
    """Return one row per `basket` and item pair `a` < `b`. `items` must be distinct and should be materialized.

    A large basket's tile grid is symmetric, so only the tiles on and above the diagonal are generated.
    """
    basket_sizes = items.groupBy(*basket).agg(
        F.expr("count(*) AS _left"), F.expr("count(*) AS _right")
    )
    left, right = (items.selectExpr(*basket, f"{item} AS {alias}") for alias in "ab")
    pairs = _join_in_tiles(left, right, basket, basket_sizes, side, "_row <= _column")
    if "_row" not in pairs.columns:
        return pairs.filter("a < b")
    return pairs.filter("_row < _column OR a < b").selectExpr(
        *basket, "least(a, b) AS a", "greatest(a, b) AS b"
    )


def pair_count_changes(
    memberships: DataFrame, basket: str, item: str, side: int = TILE_SIDE
) -> DataFrame:
    """Return the non-zero `change` in basket count for each pair `a` < `b` after items are added or removed.

    `memberships` must be materialized, with one row per basket and item and the flags `existed` and `exists`.
    Only pairs involving an added or removed item are generated, so cost scales with the delta, not the full history.
    """
    flags = ("existed", "exists")
    changed_items = memberships.filter("existed != exists").selectExpr(
        basket, f"{item} AS moved", *flags
    )
    co_occurring_items = memberships.join(changed_items, basket, "semi").selectExpr(
        basket, f"{item} AS partner", *(f"{flag} AS partner_{flag}" for flag in flags)
    )
    return (
        tiled_join(changed_items, co_occurring_items, [basket], side)
        .filter("partner_existed = partner_exists OR moved < partner")
        .groupBy(
            F.expr("least(moved, partner) AS a"),
            F.expr("greatest(moved, partner) AS b"),
        )
        .agg(
            F.expr(
                "count_if(exists AND partner_exists) - count_if(existed AND partner_existed) AS change"
            )
        )
        .filter("change != 0")
    )


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    basket: Sequence[str],
    basket_sizes: DataFrame,
    side: int,
    tile_filter: str = "true",
) -> DataFrame:
    max_basket_size, estimated_rows = basket_sizes.selectExpr(
        "coalesce(max(greatest(_left, _right)), 0)",
        "coalesce(sum(double(_left + 1) * (_right + 1)), 0)",
    ).first()
    join_keys = list(basket)
    if max_basket_size > side:
        grids = materialize(
            basket_sizes.filter(f"greatest(_left, _right) > {side}").selectExpr(
                *basket,
                f"_left DIV {side} + 1 AS _rows",
                f"_right DIV {side} + 1 AS _columns",
            )
        )
        left = _replicate_to_tiles(
            left, grids, basket, own="_row", across="_column"
        ).filter(tile_filter)
        right = _replicate_to_tiles(
            right, grids, basket, own="_column", across="_row"
        ).filter(tile_filter)
        join_keys += ["_row", "_column"]
    # Size partitions by the join's output, which adaptive execution does not account for.
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(parallelism, math.ceil(estimated_rows / _ROWS_PER_TASK)), _MAX_TASKS
    )
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, basket: Sequence[str], own: str, across: str
) -> DataFrame:
    """Hash each row to an index on the `own` axis of its basket's grid and replicate it along the `across` axis."""
    tile_index = F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce({own}s, 1)"))
    return (
        df.join(grids, list(basket), "left")
        .withColumn(own, tile_index)
        .withColumn(
            across, F.expr(f"explode(sequence(0L, coalesce({across}s, 1) - 1))")
        )
        .drop("_rows", "_columns")
    )


def frequent_sets(
    items: DataFrame,
    basket: str,
    item: str,
    min_baskets: int,
    max_size: int,
    side: int = TILE_SIDE,
) -> Iterator[DataFrame]:
    """Yield the itemsets found in at least `min_baskets` baskets, one DataFrame per size from 2 to `max_size`.

    `items` must be distinct and non-null, and should be materialized. Each result has the items in ascending order
    (`item_1`...), each item's basket count (`support_1`...) and the itemset's basket count (`baskets`).

    Candidates are generated level by level, as in Apriori, from two frequent itemsets that differ in their last
    item. Up to 63 large baskets (crawlers, shared accounts) are tracked in a per-item bitmask instead of being fully
    expanded; ANDing the masks gives the large baskets that contain an itemset. These baskets only generate candidates
    from items that occur in at least `min_baskets` of them, since any other frequent itemset must also occur in a
    regular basket. Any remaining large baskets go through the tiled join like regular ones.
    """
    tagged_items = items.select(
        basket, item, _large_basket_bit(items, basket, side).alias("_bit")
    )
    frequent_items = materialize(
        tagged_items.groupBy(item)
        .agg(F.expr("count(*) AS support"), F.expr("bit_or(_bit) AS giants"))
        .filter(f"support >= {min_baskets}")
    )
    occurrences = (
        tagged_items.join(frequent_items, item)
        .filter(f"_bit = 0 OR bit_count(giants) >= {min_baskets}")
        .selectExpr(
            basket, "_bit", f"struct({item} AS id, support, giants) AS member_1"
        )
    )
    for size in range(2, max_size + 1):
        positions = range(1, size + 1)
        *prefix_cols, last_col, new_col = member_cols = [
            f"member_{position}" for position in positions
        ]
        candidates = pairs_within_baskets(
            materialize(occurrences), [basket, "_bit", *prefix_cols], last_col, side
        )
        candidates = candidates.withColumnsRenamed({"a": last_col, "b": new_col})
        large_basket_count = (
            f"bit_count({' & '.join(f'{column}.giants' for column in member_cols)})"
        )
        frequent_itemsets = materialize(
            candidates.groupBy(
                *(
                    F.expr(f"member_{position}.id AS item_{position}")
                    for position in positions
                )
            )
            .agg(
                *(
                    F.expr(f"max(member_{position}.support) AS support_{position}")
                    for position in positions
                ),
                F.expr(f"count_if(_bit = 0) + max({large_basket_count}) AS baskets"),
            )
            .filter(f"baskets >= {min_baskets}")
        )
        yield frequent_itemsets
        is_frequent = F.expr(
            " AND ".join(
                f"member_{position}.id = item_{position}" for position in positions
            )
        )
        occurrences = candidates.join(frequent_itemsets, is_frequent, "semi")


def _large_basket_bit(items: DataFrame, basket: str, side: int) -> Column:
    """Map each of the largest baskets that exceed one tile to a distinct power of two, and all others to 0."""
    oversized = items.groupBy(basket).count().filter(F.col("count") > side)
    large_basket_ids = [
        row[0]
        for row in oversized.orderBy(F.desc("count"), basket).take(_MAX_LARGE_BASKETS)
    ]
    if not large_basket_ids:
        return F.expr("0L")
    bit_by_basket = F.map_from_arrays(
        F.lit(large_basket_ids),
        F.lit([1 << index for index in range(len(large_basket_ids))]),
    )
    return F.coalesce(F.try_element_at(bit_by_basket, F.col(basket)), F.expr("0L"))
