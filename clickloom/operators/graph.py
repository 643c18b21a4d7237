"""Graph algorithms implemented as iterative joins and aggregations over an edge list `(source, target)`.

Neighbours are always combined with map-side partial aggregation and never collected into a list, so even a node
linked to a third of the graph costs no more than its edges. Lineage is truncated by writing to scratch tables.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import make_salted_joiner
from clickloom.plans.scratch import materialize

# Number of iterations chained into one Spark plan before checkpointing to a scratch table.
_CHECKPOINT_INTERVAL = 10


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge once in each direction."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node on an undirected edge. A component's id is its minimum node id.

    Uses randomised contraction (after Bögeholz, Brand and Todor, 2020): every node merges into the node with the
    smallest hash within two hops. The graph shrinks by a constant factor per iteration regardless of topology, so
    even a long path takes a logarithmic number of iterations.
    """
    root_mappings = []
    for iteration in count():
        symmetric_edges = symmetrize_edges(edges)
        min_hash_root = F.expr(f"min_by(root, xxhash64({iteration}, root)) AS root")
        one_hop = symmetric_edges.selectExpr(
            "source", "stack(2, source, target) AS root"
        )
        one_hop_roots = materialize(one_hop.groupBy("source").agg(min_hash_root))
        root_mapping = materialize(
            symmetric_edges.join(one_hop_roots, "source")
            .groupBy(F.expr("target AS node"))
            .agg(min_hash_root)
        )
        root_mappings.append(root_mapping)
        contracted = _relabel(
            _relabel(edges, root_mapping, "source"), root_mapping, "target"
        ).filter("source != target")
        edges = materialize(
            contracted.selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            ).distinct()
        )
        if edges.isEmpty():
            break
    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        roots = _relabel(root_mapping, roots, "root")
    roots = materialize(roots)
    component_ids = materialize(
        roots.groupBy("root").agg(F.expr("min(node) AS component"))
    )
    return roots.join(component_ids, "root").select("node", "component")


def _relabel(df: DataFrame, root_mapping: DataFrame, column: str) -> DataFrame:
    lookup_df = root_mapping.selectExpr(f"node AS {column}", "root AS _merged_into")
    relabelled = df.join(lookup_df, column, "left").withColumn(
        column, F.coalesce("_merged_into", column)
    )
    return relabelled.drop("_merged_into")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous label propagation over undirected edges, each listed once, and return `(node, label)`.

    Each node starts with its own id as its label. In each iteration it takes the most frequent label among itself
    and its neighbours, breaking ties by the lowest label.
    """
    symmetric_edges = symmetrize_edges(edges)
    edges_with_self_loops = materialize(
        symmetric_edges.union(
            symmetric_edges.selectExpr("source", "source AS target").distinct()
        )
    )
    labels = edges_with_self_loops.filter("source = target").selectExpr(
        "source", "source AS label"
    )
    join_edges = make_salted_joiner(edges_with_self_loops, "source")
    most_frequent_label = F.expr("min(struct(-count, label)).label AS label")
    for iteration in range(1, iterations + 1):
        label_counts = join_edges(labels).groupBy("target", "label").count()
        labels = label_counts.groupBy(F.expr("target AS source")).agg(
            most_frequent_label
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            labels = materialize(labels)
    return labels.withColumnRenamed("source", "node")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank and return `(node, in_weight, score)`.

    `edges` holds distinct directed edges with a positive `weight` and should be materialized. Scores sum to 1 and
    their total error is within about `tolerance`. The score of dangling nodes (no outgoing edges) is redistributed
    to all nodes. It is computed once per checkpoint rather than per iteration, which gives the same fixed point.
    """
    if not 0 < damping < 1:
        raise ValueError(f"The damping factor must lie between 0 and 1, got {damping}")
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (source, outgoing, incoming)"
        )
        .groupBy("source")
        .agg(
            F.expr("sum(outgoing) AS out_weight"), F.expr("sum(incoming) AS in_weight")
        )
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(out_weight = 0)"
    ).first()
    transitions = edges.join(nodes, "source").selectExpr(
        "source", "target", "weight / out_weight AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result of every iteration.
    join_edges = make_salted_joiner(
        materialize(transitions.union(nodes.selectExpr("source", "source", "0D"))),
        "source",
    )

    scores = nodes.select("source", F.lit(1 / num_nodes).alias("score"))
    total_score = 1.0
    dangling_score = num_dangling / num_nodes
    delta = math.inf
    contraction = damping**_CHECKPOINT_INTERVAL
    while delta * contraction / (1 - contraction) > tolerance:
        base_score = (
            (1 - damping) * total_score + damping * dangling_score
        ) / num_nodes
        previous_scores = scores.withColumnRenamed("score", "before")
        updated_score = F.expr(
            f"{base_score!r}D + {damping!r}D * sum(share * score) AS score"
        )
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                join_edges(scores)
                .groupBy(F.expr("target AS source"))
                .agg(updated_score)
            )
        scores = materialize(scores)
        sum_terms = ("score", "IF(out_weight = 0, score, 0)", "abs(score - before)")
        comparison = scores.join(previous_scores, "source").join(nodes, "source")
        total_score, dangling_score, delta = comparison.selectExpr(
            *(f"coalesce(sum({term}), 0)" for term in sum_terms)
        ).first()
    return nodes.join(scores, "source").selectExpr(
        "source AS node", "in_weight", f"score / {total_score!r}D AS score"
    )
