import numpy as np
import pytest

from clickloom.llm.embedding_dedup import near_duplicate_vectors
from clickloom.llm.jaccard_join import JoinSettings, near_duplicate_classes
from clickloom.llm.linking import link_within_groups
from tests.llm.corpus import reference_components, random_text, table

MEMBERS_SCHEMA = "component bigint, node bigint, weight bigint, item binary"


def link_points(spark, points, weights, candidates):
    """Link 1-D points at most 3 apart and return the link count per node and the number of pairwise comparisons."""
    n_comparisons = spark.sparkContext.accumulator(0)

    class ScalarDistanceMetric:
        def linked(self, left, right):
            n_comparisons.add(len(left) * len(right))
            return (
                np.abs(
                    np.frombuffer(b"".join(left))[:, None]
                    - np.frombuffer(b"".join(right))
                )
                <= 3
            )

        def centre(self, items):
            return np.median(np.frombuffer(b"".join(items))).tobytes()

        def is_central(self, item, centre):
            return bool(np.abs(np.frombuffer(item) - np.frombuffer(centre))[0] <= 1.5)

    members_df = table(
        spark,
        [
            (0, node, weights[node], point.tobytes())
            for node, point in enumerate(points)
        ],
        MEMBERS_SCHEMA,
    )
    links_df = link_within_groups(
        members_df,
        ["component"],
        ScalarDistanceMetric(),
        16,
        table(spark, candidates, "node bigint, other bigint"),
    )
    return dict(links_df.groupBy("node").sum("n_links").collect()), n_comparisons.value


@pytest.mark.parametrize("crowd", [0, 3000])
def test_comparison_count_is_linear_in_chain_length(spark, crowd):
    points = np.concatenate([np.arange(600.0), np.linspace(-3.2, -2.8, crowd)])
    weights = [1 + node % 3 for node in range(len(points))]
    # The star subgraphs (a hub and its candidates) overlap, so most pairs appear in several of them.
    candidates = [
        (node, hub) for hub in range(600) for node in range(hub + 1, min(hub + 6, 600))
    ]
    candidates += [(node, 0) for node in range(600, len(points))]
    n_links, n_comparisons = link_points(spark, points, weights, candidates)
    assert n_links == dict(
        enumerate((np.abs(points[:, None] - points) <= 3) @ np.array(weights) - weights)
    )
    assert n_comparisons < 50 * len(points)


def test_avoids_redundant_comparisons_across_overlapping_star_subgraphs(spark):
    points = np.linspace(0, 12, 200)
    candidates = [
        (node, hub) for hub in range(200) for node in range(hub + 1, min(hub + 60, 200))
    ]
    n_links, n_comparisons = link_points(spark, points, [1] * 200, candidates)
    assert n_links == dict(
        enumerate((np.abs(points[:, None] - points) <= 3).sum(axis=1) - 1)
    )
    assert n_comparisons < 200 * 200


def test_successive_text_revisions_form_one_connected_component(spark):
    # Each revision has 100 shingles and shares 94 with the next, but only 88 (below the threshold) with the one after.
    words = random_text(1, 104 + 6 * 299).split()
    revisions_df = table(
        spark, [(step, " ".join(words[6 * step :][:104])) for step in range(300)]
    )
    result_df = near_duplicate_classes(
        revisions_df, JoinSettings(recall=0.999, tile_rows=8)
    )
    assert sorted(map(tuple, result_df.collect())) == reference_components(
        range(300), zip(range(299), range(1, 300))
    )


def test_meets_recall_on_random_walk_vectors(spark):
    rng = np.random.default_rng(0)
    walk = [np.eye(64)[0]]
    for _ in range(1499):
        orthogonal = rng.standard_normal(64)
        orthogonal -= orthogonal @ walk[-1] * walk[-1]
        walk.append(
            0.955 * walk[-1]
            + np.sqrt(1 - 0.955**2) * orthogonal / np.linalg.norm(orthogonal)
        )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(walk)]
    vectors_df = table(spark, rows, "vec_id bigint, embedding array<double>, label int")
    actual_degrees = np.array(
        [
            row.n_links
            for row in sorted(
                near_duplicate_vectors(vectors_df, cell_rows=16).collect()
            )
        ]
    )
    exact_degrees = (np.array(walk) @ np.array(walk).T >= 0.93).sum(axis=1) - 1
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.999 * exact_degrees.sum()
