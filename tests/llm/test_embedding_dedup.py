from itertools import combinations

import numpy as np

from clickloom.llm import queries
from clickloom.llm.embedding_dedup import near_duplicate_vectors
from tests.comparing import assert_rows
from tests.llm.corpus import reference_components, read_stored_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows):
    normalized = {}
    for row_index, (vec_id, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [], float)
        if (
            vec_id is not None
            and label is not None
            and np.isfinite(vector).all()
            and vector.any()
        ):
            vector /= np.abs(vector).max()
            normalized[row_index] = (label, len(vector)), vector / np.linalg.norm(
                vector
            )
    edges = (
        (i, j)
        for i, j in combinations(normalized, 2)
        if normalized[i][0] == normalized[j][0]
        and normalized[i][1] @ normalized[j][1] >= 0.93
    )
    return [
        (row_id, degree, min_id, kept)
        for row_id, min_id, degree, kept in reference_components(
            [row[0] for row in rows], edges
        )
    ]


def random_vector_with_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (vec_id, embedding, 1)
        for vec_id, embedding in enumerate(invalid_embeddings * 2)
    ]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e300, 2e300], 1),
        (-5, [1e-300, 2.1e-300], 1),
    ]
    rows += [
        (22, [-1.0, -2.0], 1),
        (23, [1.0, 2.0], 2),
        (24, [1.0, 2.0], None),
        (25, [1.0, 2.0], None),
    ]
    rows += [
        (None, [1.0, 2.0], 1),
        (26, [1.0, 2.0, 0.0], 1),
        (27, [1.0] * 5000, 1),
        (28, [2.0] * 5000, 1),
    ]
    vectors_df = table(
        spark, rows, VECTORS_SCHEMA, clashing=["id", "item", "kept", "cell"]
    )
    assert_rows(near_duplicate_vectors(vectors_df), brute_force_dedup(rows))


def test_deduplicates_dense_cluster_and_chain_in_label_spanning_many_cells(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((200, 32)))
    vectors += [
        random_vector_with_cosine(rng, vectors[0], cosine)
        for cosine in rng.uniform(0.94, 1, 150)
    ]
    for _ in range(20):
        vectors.append(random_vector_with_cosine(rng, vectors[-1], 0.95))
    rows = [(1000 - i, vector.tolist(), 7) for i, vector in enumerate(vectors)]
    assert_rows(
        near_duplicate_vectors(
            table(spark, rows, VECTORS_SCHEMA), recall=0.999999, cell_rows=24
        ),
        brute_force_dedup(rows),
    )


def test_meets_recall_just_above_threshold_without_false_positives(spark):
    rng, rows = np.random.default_rng(2), []
    for pair_id, vector in enumerate(rng.standard_normal((1200, 64))):
        neighbour = random_vector_with_cosine(
            rng, vector, 0.930001 if pair_id < 1000 else 0.929999
        )
        rows += [
            (2 * pair_id, vector.tolist(), 1),
            (2 * pair_id + 1, neighbour.tolist(), 1),
        ]
    result_df = near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), cell_rows=100
    )
    duplicate_ids = [row.vec_id for row in result_df.filter("NOT kept").collect()]
    assert max(duplicate_ids) < 2000 and len(duplicate_ids) >= 0.995 * 1000


def test_empty_table_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []


def test_query_matches_brute_force_on_all_vectors(spark, small_shop):
    expected = brute_force_dedup(
        read_stored_rows(small_shop, "embeddings", "vec_id", "embedding", "label")
    )
    assert_rows(queries.embedding_duplicates(spark, small_shop), expected)
