"""Find near-duplicate vectors by counting collisions on sorted random projections (QALSH; Huang et al., 2015).

On each projection, a vector collides with all vectors inside a window centred on it. Similar vectors collide on
most projections, so cosine similarity is computed only for pairs that reach a count calibrated to the target recall.

A window contains a fixed fraction of all vectors, so counting collisions across a whole label would take quadratic
time. Large labels are therefore partitioned into cells (LSH buckets) by the signs of additional projections, using
as many independent hash tables as the target recall requires, and collisions are counted within each cell.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import lengths_to_offsets
from clickloom.llm.linking import (
    deduplicate_to_nodes,
    links_to_edges,
    label_rows,
    link_within_groups,
)
from clickloom.llm.tasks import (
    Columns,
    add_columns,
    materialize_to_scratch,
    stores_only_result,
)
from clickloom.llm.texts import RaggedArray
from clickloom.operators.graph import connected_components

# Window half-width, in standard deviations of the projected distance of a pair exactly at the threshold.
_HALF_WINDOW = 1.5
_MAX_BATCH_VALUES = 1 << 20


@stores_only_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    projections: int = 48,
    cell_rows: int = 1024,
) -> DataFrame:
    """Cluster `(vec_id, embedding, label)` rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Rows with the same label are linked if their double-precision cosine similarity is at least `threshold`. A pair
    exactly at the threshold is found with probability `recall`, and closer pairs with higher probability. `n_links`
    counts the other directly linked rows, `component_id` is the minimum id in the connected component, and `kept`
    is true if that is the row's own id.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different dimensions are not compared. Duplicate rows count as copies of
    each other and are all returned. Empty input produces empty output, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, and projections between 1 and 255"
        )
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    element_type, dtype = ("float", "<f4") if is_float32 else ("double", "<f8")
    # Split the false negative budget evenly between LSH bucketing and collision counting.
    metric = _AngularMetric(threshold, (1 - recall) / 2, projections, dtype)

    input_df = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id",
        "label",
        f"CAST(embedding AS array<{element_type}>)",
    )
    serialized_df = add_columns(
        input_df, F.col("embedding"), "item binary", metric.usable_bytes
    )
    hashed_df = materialize_to_scratch(
        serialized_df.selectExpr(
            "id", "CAST(label AS string)", "unhex(sha2(item, 256)) AS digest", "item"
        )
    )
    nodes_df = deduplicate_to_nodes(
        hashed_df, ["label", "digest"], ["item"]
    ).withColumn("width", F.length("item"))

    n_hyperplanes = F.expr(f"greatest(0, ceil(log2(count(*) / {cell_rows}))) AS cuts")
    with_hyperplane_count_df = nodes_df.join(
        materialize_to_scratch(nodes_df.groupBy("label", "width").agg(n_hyperplanes)),
        ["label", "width"],
    )
    with_cells_df = materialize_to_scratch(
        add_columns(
            with_hyperplane_count_df,
            F.struct("item", "cuts"),
            "cells array<bigint>",
            metric.cells,
        )
    )
    cell_members_df = with_cells_df.selectExpr("*", "posexplode(cells) AS (way, cell)")
    cell_links_df = link_within_groups(
        cell_members_df, ["label", "width", "way", "cell"], metric, 2 * cell_rows
    )

    # A pair can share several cells, so count links in a second pass per component to avoid double counting.
    components_df = materialize_to_scratch(
        connected_components(links_to_edges(cell_links_df))
    )
    links_df = link_within_groups(
        materialize_to_scratch(nodes_df.join(components_df, "node")),
        ["component"],
        metric,
        2 * cell_rows,
        cell_links_df,
    )
    labelled_df = label_rows(
        hashed_df.drop("item"), ["label", "digest"], nodes_df, links_df, components_df
    )
    return labelled_df.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )


@lru_cache(maxsize=16)
def _random_projections(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, dimensions))


@dataclass(frozen=True)
class _AngularMetric:
    """Angular distance metric that prefilters vector pairs by collision count before comparing them exactly."""

    threshold: float
    allowed_miss: float
    projections: int
    dtype: str

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that misses a pair at the threshold with probability at most `allowed_miss`."""
        collision_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        n_trials = self.projections
        pmf = [
            math.comb(n_trials, count)
            * collision_prob**count
            * (1 - collision_prob) ** (n_trials - count)
            for count in range(n_trials + 1)
        ]
        return int(np.searchsorted(np.cumsum(pmf), self.allowed_miss, "right"))

    def usable_bytes(self, embeddings: pa.Array) -> Columns:
        """Serialize each vector to bytes, or null if it is null, empty, zero or has a null or non-finite element."""
        values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(self.dtype)
        offsets = lengths_to_offsets(embeddings.value_lengths().fill_null(0).to_numpy())
        n_nonfinite, n_nonzero = (
            np.diff(lengths_to_offsets(mask)[offsets])
            for mask in (~np.isfinite(values), values != 0)
        )
        valid_indices = pa.array(
            np.arange(len(embeddings)), mask=(n_nonfinite > 0) | (n_nonzero == 0)
        )
        return [RaggedArray(values, offsets).to_binary().take(valid_indices)]

    def cells(self, rows: pa.StructArray) -> Columns:
        """Return each vector's cell in every independent hash table, using `cuts` random hyperplanes per table."""
        same_side_prob = 1 - math.acos(self.threshold) / math.pi
        cells = []
        for item, n_hyperplanes in zip(
            rows.field("item").to_pylist(), rows.field("cuts").to_pylist()
        ):
            n_tables = (
                math.ceil(
                    math.log(self.allowed_miss)
                    / math.log1p(-(same_side_prob**n_hyperplanes))
                )
                if n_hyperplanes
                else 1
            )
            (vector,) = self._scaled([item])
            sign_bits = (
                _random_projections(1, len(vector), n_tables * n_hyperplanes) @ vector
                > 0
            ).reshape(n_tables, n_hyperplanes)
            cells.append(sign_bits @ (1 << np.arange(n_hyperplanes)))
        return [cells]

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        queries = self._scaled(left)
        targets = self._scaled(right)
        query_norms = np.linalg.norm(queries, axis=1)
        target_norms = np.linalg.norm(targets, axis=1)
        is_linked = (
            self._collisions(
                queries / query_norms[:, None], targets / target_norms[:, None]
            )
            >= self.min_collisions
        )
        candidates = np.argwhere(is_linked)
        batch_size = max(1, _MAX_BATCH_VALUES // queries.shape[1])
        for start in range(0, len(candidates), batch_size):
            query_indices, target_indices = candidates[start : start + batch_size].T
            dot_products = np.einsum(
                "ij,ij->i", queries[query_indices], targets[target_indices]
            )
            is_linked[query_indices, target_indices] = (
                dot_products
                / (query_norms[query_indices] * target_norms[target_indices])
                >= self.threshold
            )
        return is_linked

    def _collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections on which each target falls within each query's window. Expects unit vectors."""
        directions = _random_projections(0, queries.shape[1], self.projections)
        radius = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)
        index_dtype = np.min_scalar_type(len(targets))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(values)
            rank = np.empty(len(values), index_dtype)
            rank[order] = np.arange(len(values))
            starts = np.searchsorted(values[order], centres - radius).astype(
                index_dtype
            )
            ends = np.searchsorted(values[order], centres + radius, "right").astype(
                index_dtype
            )
            # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
            counts += (rank - starts[:, None] < (ends - starts)[:, None]).view(np.uint8)
        return counts

    def centre(self, items: Sequence[bytes]) -> bytes:
        vectors = self._scaled(items)
        return (
            np.median(vectors / np.linalg.norm(vectors, axis=1)[:, None], axis=0)
            .astype(self.dtype)
            .tobytes()
        )

    def is_central(self, item: bytes, centre: bytes) -> bool:
        vector, centre_vector = self._scaled([item, centre])
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        return bool(
            vector @ centre_vector
            > half_angle_cosine * np.linalg.norm(vector) * np.linalg.norm(centre_vector)
        )

    def _scaled(self, items: Sequence[bytes]) -> np.ndarray:
        """Deserialize vectors to float64, scaling each by a power of two so that squaring cannot overflow."""
        vectors = (
            np.frombuffer(b"".join(items), self.dtype)
            .reshape(len(items), -1)
            .astype(np.float64)
        )
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
