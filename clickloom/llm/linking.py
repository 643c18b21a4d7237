"""Helpers shared by both near-duplicate operators: exact deduplication and linking within groups of any size.

Pairs are never materialized. Each task compares two bounded tiles and emits one row per item, containing its link
count within those tiles and one item that it is connected to.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.arrays import component_labels
from clickloom.llm.tasks import (
    Columns,
    add_columns,
    map_small_groups,
    materialize_to_scratch,
)

_TILE_BYTES = 4 << 20
# A fringe with at most this many tiles is compared with its whole group, without estimating the cost of splitting.
_SMALL_GROUP_TILES = 4
# Each member stores a list of its hubs. A group is not split if any list would exceed this length.
_MAX_HUBS = 1024
_SINGLE_STAR_EXPRS = ("-1L AS hub", "CAST(array() AS array<bigint>) AS earlier_hubs")
_TILE_COLUMNS = ("core_tiles", "fringe_tiles")
_TILE_COUNT_EXPRS = (
    "ceil(sum(IF(in_core, load, 0))) AS core_tiles",
    "ceil(sum(IF(in_core, 0, load))) AS fringe_tiles",
)
# The number of tiles that a member's own tile is compared with.
_PARTNER_TILES_EXPR = "(fringe_tiles + IF(in_core, 0, core_tiles))"


class Metric(Protocol):
    """A distance metric over items serialized as bytes, with a radius within which two items are linked."""

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix indicating which left items are linked to which right items."""

    def centre(self, items: Sequence[bytes]) -> bytes:
        """Return a point close to most of the items, if one exists."""

    def is_central(self, item: bytes, centre: bytes) -> bool:
        """Return whether the item is within half the radius of the centre."""


def deduplicate_to_nodes(
    rows: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Materialize the minimum-`id` row for each non-null key, adding a `node` id and the row count as `weight`."""
    min_row = F.min(F.struct("id", *value_cols)).alias("least")
    grouped = (
        rows.dropna(subset=["id", *key_cols])
        .groupBy(*key_cols)
        .agg(F.expr("count(*) AS weight"), min_row)
    )
    return materialize_to_scratch(
        grouped.select(
            *key_cols,
            "weight",
            "least.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )


def label_rows(
    rows: DataFrame,
    key_cols: Sequence[str],
    nodes: DataFrame,
    links: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Add `n_links`, `class_id` (the component's minimum `id`) and `kept` to the source rows of `nodes`."""
    link_counts = links.groupBy("node").agg(F.expr("sum(n_links) AS n_links"))
    node_components = materialize_to_scratch(
        nodes.select(*key_cols, "node", "id", "weight")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            *key_cols,
            "id",
            "weight - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    class_ids = materialize_to_scratch(
        node_components.groupBy("component").agg(F.expr("min(id) AS class_id"))
    )
    classes = node_components.join(class_ids, "component").select(
        *key_cols, "n_links", "class_id"
    )
    has_keys = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ("id", *key_cols)))
    singletons = rows.filter(~has_keys).withColumns(
        {"n_links": F.lit(0), "class_id": F.col("id")}
    )
    labelled = (
        rows.filter(has_keys).join(classes, list(key_cols)).unionByName(singletons)
    )
    return labelled.withColumn("kept", F.expr("id <=> class_id"))


def link_within_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    metric: Metric,
    tile_rows: int,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Link the `(node, weight, item)` members of each group and materialize `(node, other, n_links)` rows.

    Summing `n_links` over a node's rows in one group gives the total weight of the members linked to it. The edges
    from `node` to `other` have the same connected components as the links, and both endpoints of a link share an
    `other`. Members without links are omitted.

    A group that exceeds one tile usually consists of near-duplicates. Its *core* members, those within half the
    radius of its centre, are all linked by the triangle inequality and are not compared with each other. Only the
    remaining members, the *fringe*, are compared with the whole group, in tiles distributed across the cluster.

    A long chain is almost entirely fringe. If the groups are connected components from a candidate search, pass its
    `candidates`: `(node, other)` rows that place both endpoints of each candidate pair in the *star* around one
    `other`, the *hub*. The fringe is then compared within its stars instead of the whole group when that is cheaper.
    """
    group_cols = list(group_cols)
    load = F.expr(f"greatest(length(item) / {_TILE_BYTES}, 1 / {tile_rows}) AS load")
    members = members.select(*group_cols, "node", "weight", "item", load)
    large_groups = materialize_to_scratch(
        members.groupBy(group_cols)
        .agg(F.expr("ceil(sum(load)) AS tiles"))
        .filter("tiles > 1")
    )
    single_tile_exprs = ("*", *_SINGLE_STAR_EXPRS, "0L AS tile", "0L AS partner")
    if large_groups.isEmpty():
        return materialize_to_scratch(
            _compare_tiles(members.selectExpr(*single_tile_exprs), group_cols, metric)
        )

    large_group_members = materialize_to_scratch(
        _with_core_flag(members.join(large_groups, group_cols), group_cols, metric)
    )
    core_exprs = (
        "sum(weight) FILTER (WHERE in_core) AS core_weight",
        "min(node) FILTER (WHERE in_core) AS core_node",
    )
    group_stats = materialize_to_scratch(
        large_group_members.groupBy(group_cols).agg(
            *map(F.expr, _TILE_COUNT_EXPRS + core_exprs)
        )
    )
    linked_core_members = large_group_members.join(group_stats, group_cols).filter(
        "in_core AND core_weight > weight"
    )
    core_links = linked_core_members.selectExpr(
        "node", "core_node", "core_weight - weight"
    )
    tiled = _split_into_stars(
        large_group_members, group_stats, group_cols, candidates
    ).selectExpr(
        *members.columns,
        "hub",
        "earlier_hubs",
        "IF(in_core, fringe_tiles, 0) + pmod(xxhash64(node), IF(in_core, core_tiles, fringe_tiles)) AS tile",
        f"explode(sequence(0L, {_PARTNER_TILES_EXPR} - 1)) AS partner",
    )
    small_group_members = members.join(
        large_groups, group_cols, "left_anti"
    ).selectExpr(*single_tile_exprs)
    return materialize_to_scratch(
        _compare_tiles(
            small_group_members.unionByName(tiled), group_cols, metric
        ).union(core_links)
    )


def _split_into_stars(
    members: DataFrame,
    group_stats: DataFrame,
    group_cols: list[str],
    candidates: DataFrame | None,
) -> DataFrame:
    """Return one row per member of each star that has a fringe, with `hub`, tile counts and `earlier_hubs`.

    A group is treated as a single star unless splitting it into candidate stars requires less item replication.
    """
    unsplit = members.join(
        group_stats.filter("fringe_tiles > 0").selectExpr(
            *group_cols, *_TILE_COLUMNS, *_SINGLE_STAR_EXPRS
        ),
        group_cols,
    )
    large_fringe_groups = group_stats.filter(f"fringe_tiles > {_SMALL_GROUP_TILES}")
    if candidates is None or large_fringe_groups.isEmpty():
        return unsplit

    node_hubs = candidates.selectExpr(
        "stack(2, node, other) AS node", "other AS hub"
    ).distinct()
    memberships = materialize_to_scratch(
        members.drop("item")
        .join(large_fringe_groups, group_cols, "left_semi")
        .join(node_hubs, "node")
    )
    stars = materialize_to_scratch(
        memberships.groupBy("hub")
        .agg(*map(F.expr, _TILE_COUNT_EXPRS))
        .filter("fringe_tiles > 0")
    )
    memberships = memberships.join(stars, "hub")
    copy_count = F.expr(f"sum(double({_PARTNER_TILES_EXPR})) AS copies")
    node_costs = memberships.groupBy(*group_cols, "node").agg(
        F.expr("count(*) AS hubs"), copy_count
    )
    costs = node_costs.groupBy(group_cols).agg(
        F.expr("max(hubs) AS hubs"), F.expr("sum(copies) AS copies_in_stars")
    )
    costs = costs.join(unsplit.groupBy(group_cols).agg(copy_count), group_cols)
    split_groups = materialize_to_scratch(
        costs.filter(f"copies_in_stars < copies AND hubs <= {_MAX_HUBS}").select(
            group_cols
        )
    )

    preceding_window = (
        Window.partitionBy("node")
        .orderBy("hub")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_hubs = F.collect_list("hub").over(preceding_window).alias("earlier_hubs")
    assignments = memberships.join(split_groups, group_cols, "left_semi").select(
        "node", *_TILE_COLUMNS, "hub", earlier_hubs
    )
    star_members = members.join(split_groups, group_cols, "left_semi").join(
        assignments, "node"
    )
    return unsplit.join(split_groups, group_cols, "left_anti").unionByName(star_members)


def _with_core_flag(
    members: DataFrame, group_cols: list[str], metric: Metric
) -> DataFrame:
    """Add `in_core`. The centre is estimated from a tile-sized sample and affects only performance."""

    def find_centre(key: tuple, rows: list[tuple]) -> list[tuple]:
        return [(*key, metric.centre([item for item, in rows]))]

    def flag_core_members(pairs: pa.StructArray) -> Columns:
        items = pairs.field("item")
        centres = pairs.field("centre")
        return [
            [
                centre.is_valid and metric.is_central(item.as_py(), centre.as_py())
                for item, centre in zip(items, centres)
            ]
        ]

    sample = members.filter("pmod(hash(node), tiles) = 0").select(*group_cols, "item")
    schema = sample.withColumnRenamed("item", "centre").schema.toNullable().toDDL()
    with_centres = members.join(
        materialize_to_scratch(
            map_small_groups(sample, group_cols, schema, find_centre)
        ),
        group_cols,
        "left",
    )
    return add_columns(
        with_centres, F.struct("item", "centre"), "in_core boolean", flag_core_members
    ).drop("centre", "tiles")


def _compare_tiles(
    tiled: DataFrame, group_cols: list[str], metric: Metric
) -> DataFrame:
    def compare_tile_pair(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        tiles, nodes, weights, items, earlier_hubs = zip(*rows)
        nodes = np.array(nodes)
        weights = np.array(weights)
        left, right = (np.flatnonzero(np.array(tiles) == tile) for tile in key[-2:])
        if len(rows) < 2 or not len(left) or not len(right):
            return
        left_items = [items[idx] for idx in left]
        if key[-2] == key[-1]:
            linked = np.triu(metric.linked(left_items, left_items), 1)
        else:
            linked = metric.linked(left_items, [items[idx] for idx in right])
        for already_compared in _shared_hub_blocks(
            [earlier_hubs[idx] for idx in left], [earlier_hubs[idx] for idx in right]
        ):
            linked[already_compared] = False
        left_idx, right_idx = np.nonzero(linked)
        sources = left[left_idx]
        targets = right[right_idx]
        n_links = np.bincount(sources, weights[targets], len(rows)) + np.bincount(
            targets, weights[sources], len(rows)
        )
        roots = nodes[component_labels(len(rows), sources, targets)]
        has_links = n_links > 0
        yield from zip(
            nodes[has_links].tolist(),
            roots[has_links].tolist(),
            n_links[has_links].astype(np.int64).tolist(),
        )

    key_cols = [*group_cols, "hub", "low", "high"]
    pair_exprs = ("least(tile, partner) AS low", "greatest(tile, partner) AS high")
    paired = tiled.selectExpr(
        *group_cols,
        "hub",
        *pair_exprs,
        "tile",
        "node",
        "weight",
        "item",
        "earlier_hubs",
    )
    return map_small_groups(
        paired, key_cols, "node bigint, other bigint, n_links bigint", compare_tile_pair
    )


def _shared_hub_blocks(
    left: Sequence[list[int]], right: Sequence[list[int]]
) -> Iterator[tuple]:
    """For each hub, return the indices of the left-by-right submatrix whose rows and columns share that hub."""
    indices_by_hub = defaultdict(lambda: ([], []))
    for side, hub_lists in enumerate((left, right)):
        for idx, hubs in enumerate(hub_lists):
            for hub in hubs:
                indices_by_hub[hub][side].append(idx)
    return (np.ix_(*indices) for indices in indices_by_hub.values())


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert `(node, other)` rows to materialized, distinct `(source, target)` edges."""
    edges = links.selectExpr(
        "least(node, other) AS source", "greatest(node, other) AS target"
    )
    return materialize_to_scratch(edges.filter("source != target").distinct())
