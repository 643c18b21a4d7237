"""Near-duplicate text detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set of word shingles is represented by a MinHash sketch, with one token per hash function. A *run* partitions
all sets recursively: each bucket samples about 1 / threshold sketch positions, and the sets that share a token at
a sampled position form a child bucket. Small buckets are compared pairwise, and runs are repeated until the target
recall is reached for pairs at the threshold. Candidates are then verified against the full shingle sets, so there
are no false positives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    combine_hashes,
    distinct,
    component_labels,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from clickloom.llm.findings import (
    keyed_texts,
    join_findings,
    prefilter_by_hash,
    anti_join_findings,
)
from clickloom.llm.linking import (
    deduplicate_to_nodes,
    links_to_edges,
    label_rows,
    link_within_groups,
)
from clickloom.llm.tasks import (
    Columns,
    add_columns,
    map_batches,
    map_small_groups,
    materialize_to_scratch,
    stores_only_result,
    unique_column_name,
)
from clickloom.llm.texts import RaggedArray, word_hashes
from clickloom.operators.graph import connected_components

_SKETCH_SIZE = 128
_MULTIPLIERS = splitmix64(np.arange(1, _SKETCH_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
# Each set's paths can be computed locally, so several recursion levels are processed per shuffle.
_LEVELS_PER_SHUFFLE = 4
# Recursion depth assumed when planning the initial runs. More runs are added if the actual depth is greater.
_PLANNED_DEPTH = 16
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, target recall for pairs at the threshold, and bucket and tile sizes."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_rows: int = 256
    tile_rows: int = 512

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
        ):
            raise ValueError(
                f"Need shingles of a word or more, a threshold from 0.5 to 1 and a recall below 1: {self}"
            )


def near_duplicate_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `kept` for each `(doc_id, text)` row.

    Two rows are linked if the Jaccard similarity of their word shingles is at least the threshold. Texts are split
    on ASCII whitespace, A-Z is lowercased, and shingles are identified by 64-bit hashes. `n_links` is the number of
    other directly linked rows, `class_id` is the minimum id in the connected component, and `kept` is true if the
    row has that id.

    Texts are not truncated. A text shorter than a shingle produces one shingle containing all its words. A row with
    a null id or no words (null, empty or blank) has no links and is kept. Repeated rows count as duplicates of each
    other and are all returned. Empty input produces an empty result, and other columns are ignored.
    """
    return _label_duplicates(documents, settings).selectExpr(
        "id AS doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_classes`, with all columns, deduplicated by id and text."""
    row_counts = (
        _label_duplicates(documents, settings)
        .groupBy(F.expr("id AS doc_id"), "text_hash", "kept")
        .count()
    )
    duplicates = materialize_to_scratch(row_counts.filter("NOT kept OR count > 1"))
    remaining = anti_join_findings(documents, duplicates)
    repeated_keys = duplicates.filter("kept")
    if repeated_keys.isEmpty():
        return remaining
    dedup_col = unique_column_name(documents, "kept_row")
    repeated_rows = join_findings(
        prefilter_by_hash(documents, repeated_keys)[0],
        repeated_keys,
        dedup_col,
        "inner",
    )
    return remaining.union(repeated_rows.dropDuplicates([dedup_col]).drop(dedup_col))


@stores_only_result
def _label_duplicates(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = keyed_texts(documents).withColumnRenamed("doc_id", "id")
    sketch_fn = partial(_digest_and_sketch, settings.shingle_words)
    rows = materialize_to_scratch(
        add_columns(
            texts, F.col("text"), "digest binary, tokens binary", sketch_fn
        ).drop("text")
    )
    nodes = deduplicate_to_nodes(rows, ["digest"], ["text_hash", "tokens"])

    candidates = _find_candidate_pairs(nodes.select("node", "tokens"), settings)
    components = connected_components(links_to_edges(candidates))
    candidate_nodes = materialize_to_scratch(
        nodes.join(components, "node").select(
            "id", "text_hash", "component", "node", "weight"
        )
    )
    join_keys = ["id", "text_hash"]
    members = (
        prefilter_by_hash(texts, candidate_nodes)[0]
        .join(candidate_nodes, join_keys)
        .dropDuplicates(join_keys)
    )
    with_shingles = add_columns(
        members,
        F.col("text"),
        "item binary",
        partial(_shingle_sets, settings.shingle_words),
    )
    metric = _JaccardMetric(settings.threshold)
    links = link_within_groups(
        materialize_to_scratch(with_shingles.drop("text")),
        ["component"],
        metric,
        settings.tile_rows,
        candidates,
    )
    classes = connected_components(links_to_edges(links))
    return label_rows(rows.drop("tokens"), ["digest"], nodes, links, classes).drop(
        "digest"
    )


def _shingle_sets(shingle_words: int, texts: pa.Array) -> Columns:
    """Return each text's distinct shingle hashes in ascending order, serialized as bytes."""
    words = word_hashes(texts)
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    shingles = words.values[starts]
    for shift in range(1, shingle_words):
        shingles = combine_hashes(
            shingles,
            words.values.take(starts + shift, mode="clip")
            * (starts + shift < text_ends),
        )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    unique_idx, _ = run_bounds(shingles, text_ends)
    return [
        RaggedArray(
            shingles[unique_idx], np.searchsorted(unique_idx, offsets)
        ).to_binary()
    ]


def _digest_and_sketch(shingle_words: int, texts: pa.Array) -> Columns:
    """Return each shingle set's 128-bit digest (null if the set is empty) and MinHash sketch of 16-bit tokens."""
    (sets,) = _shingle_sets(shingle_words, texts)
    set_bytes = RaggedArray.of_bytes(sets)
    shingles = set_bytes.values.view(np.uint64).astype(np.uint32)
    non_empty = set_bytes.lengths > 0
    sketches = np.zeros((len(sets), _SKETCH_SIZE), np.uint16)
    starts = set_bytes.offsets[:-1][non_empty] // 8
    sketches[non_empty] = np.transpose(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if shingle_set else None
        for shingle_set in sets.to_pylist()
    ]
    return digests, [sketch.tobytes() for sketch in sketches]


class _RecallEstimator:
    """Tracks the probability that all completed runs missed a pair whose similarity equals the threshold."""

    def __init__(self, settings: JoinSettings):
        self._settings = settings
        similarity = settings.threshold
        match_counts = np.arange(_SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [math.comb(_SKETCH_SIZE, count) for count in range(_SKETCH_SIZE + 1)], float
        )
        # For each number of matching sketch positions: its probability, and the miss probability so far given it.
        self._chances = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (_SKETCH_SIZE - match_counts)
        )
        self._missed = np.ones(_SKETCH_SIZE + 1)
        self.min_agreeing = int(
            np.searchsorted(np.cumsum(self._chances), (1 - settings.recall) / 10)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of additional runs at this depth needed to reach the target recall."""
        num_runs = 0
        miss_prob = self._missed_by_run(depth)
        while (
            self._chances @ (self._missed * miss_prob**num_runs)
            > 1 - self._settings.recall
        ):
            num_runs += 1
        return num_runs

    def record(self, num_runs: int, depth: int) -> None:
        self._missed *= self._missed_by_run(depth) ** num_runs

    def _missed_by_run(self, depth: int) -> np.ndarray:
        """Model a pair's shared paths as a branching process and return its probability of extinction by `depth`."""
        extra_child_prob, num_children = math.modf(1 / self._settings.threshold)
        match_counts = np.arange(_SKETCH_SIZE + 1)
        extinction_prob = np.zeros(_SKETCH_SIZE + 1)
        for _ in range(depth):
            child_extinction = 1 - match_counts / _SKETCH_SIZE * (1 - extinction_prob)
            extinction_prob = child_extinction**num_children * (
                1 - extra_child_prob + extra_child_prob * child_extinction
            )
        return np.where(match_counts < self.min_agreeing, 1.0, extinction_prob)


@stores_only_result
def _find_candidate_pairs(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `(node, other)` rows that map each run's likely similar sets to a shared representative, `other`."""
    estimator = _RecallEstimator(settings)
    leaves = []
    completed_runs = 0
    depth = _PLANNED_DEPTH
    while num_runs := estimator.runs_needed(depth):
        roots = F.expr(
            f"transform(sequence({completed_runs}L, {completed_runs + num_runs - 1}L), run -> struct(run AS path, 0L AS size))"
        )
        levels = list(
            _split_recursively(sets, sets.withColumn("buckets", roots), settings)
        )
        leaves = leaves + levels
        completed_runs = completed_runs + num_runs
        depth = len(levels) * _LEVELS_PER_SHUFFLE
        estimator.record(num_runs, depth)
    assignments = reduce(DataFrame.union, leaves)

    small_buckets = assignments.filter(f"size <= {settings.bucket_rows}").groupBy(
        "path"
    )
    # Many paths produce buckets with identical members, so deduplicate them before comparing.
    buckets = (
        small_buckets.agg(F.expr("sort_array(collect_list(node)) AS nodes"))
        .groupBy("nodes")
        .agg(F.min("path"))
    )
    members = (
        buckets.toDF("nodes", "path")
        .selectExpr("path", "explode(nodes) AS node")
        .join(sets, "node")
    )
    compare_fn = partial(_compare_bucket, estimator.min_agreeing)
    pairs = map_small_groups(members, ["path"], "node bigint, other bigint", compare_fn)
    return pairs.union(
        assignments.filter(f"size > {settings.bucket_rows}").select(
            "node", "first_node"
        )
    )


def _split_recursively(
    sets: DataFrame, frontier: DataFrame, settings: JoinSettings
) -> Iterator[DataFrame]:
    """Yield the sets that have reached a leaf bucket after each shuffle.

    A leaf bucket is either small or dense. A dense bucket retains as large a fraction of its parent as expected if
    all sets were similar. Splitting it further would only duplicate it, so its members go to exact comparison together.
    """
    dense_condition = f"parent_size > 0 AND size >= parent_size * {settings.threshold**_LEVELS_PER_SHUFFLE}D"
    is_leaf = F.expr(f"size <= {settings.bucket_rows} OR ({dense_condition})")

    def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_child_buckets(batch, settings.threshold) for batch in batches)

    while True:
        paths = materialize_to_scratch(
            map_batches(
                frontier, "node bigint, path bigint, parent_size bigint", extend_paths
            )
        )
        sizes = paths.groupBy("path").agg(
            F.expr("count(*) AS size"), F.expr("min(node) AS first_node")
        )
        assignments = materialize_to_scratch(
            paths.join(materialize_to_scratch(sizes.filter("size > 1")), "path")
        )
        yield assignments.filter(is_leaf)
        to_split = assignments.filter(~is_leaf)
        if to_split.isEmpty():
            return
        frontier = (
            to_split.groupBy("node")
            .agg(F.expr("collect_list(struct(path, size)) AS buckets"))
            .join(sets, "node")
        )


def _child_buckets(sets: pa.RecordBatch, threshold: float) -> Columns:
    """Extend each set's bucket paths. The path hash seeds the sampling, so sets on a path use the same positions."""
    sketches = (
        RaggedArray.of_bytes(sets["tokens"])
        .values.view(np.uint16)
        .reshape(-1, _SKETCH_SIZE)
    )
    set_idx = lengths_to_segment_ids(sets["buckets"].value_lengths().to_numpy())
    buckets = sets["buckets"].flatten()
    paths = buckets.field("path").to_numpy().view(np.uint64)
    parent_idx = np.arange(len(buckets))
    for _ in range(_LEVELS_PER_SHUFFLE):
        child_counts = (1 / threshold + (splitmix64(~paths) >> 32) / 2**32).astype(
            np.int64
        )
        parent_idx = np.repeat(parent_idx, child_counts)
        seeds = combine_hashes(
            np.repeat(paths, child_counts), concat_ranges(1, child_counts).view("u8")
        )
        paths = combine_hashes(
            seeds, sketches[set_idx[parent_idx], seeds % _SKETCH_SIZE].astype(np.uint64)
        )
    return (
        sets["node"].to_numpy()[set_idx[parent_idx]],
        paths.view(np.int64),
        buckets.field("size").to_numpy()[parent_idx],
    )


def _compare_bucket(min_agreeing: int, _: tuple, rows: list[tuple]) -> list[tuple]:
    nodes, sketch_bytes = zip(*sorted(rows))
    sketches = np.frombuffer(b"".join(sketch_bytes), np.uint16).reshape(
        -1, _SKETCH_SIZE
    )
    match_counts = (sketches[:, None] == sketches).sum(axis=2, dtype=np.uint8)
    roots = component_labels(len(nodes), *np.nonzero(match_counts >= min_agreeing))
    return [
        (node, nodes[root]) for node, root in zip(nodes, roots) if node != nodes[root]
    ]


@dataclass(frozen=True)
class _JaccardMetric:
    """Exact Jaccard distance between full shingle sets."""

    threshold: float

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return the match matrix, computing intersection sizes from incidence matrix products over shared shingles."""
        sets = left if left is right else [*left, *right]
        sizes = np.array([len(shingle_set) // 8 for shingle_set in sets])
        shingle_ids = distinct(np.frombuffer(b"".join(sets), np.uint64)).inverse
        is_shared = np.bincount(shingle_ids) > 1
        row_idx = lengths_to_segment_ids(sizes)[is_shared[shingle_ids]]
        col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        intersection = np.zeros((len(left), len(right)))
        num_shared = int(is_shared.sum())
        chunk_width = _MATRIX_CELLS // len(sets)
        for start in range(0, num_shared, chunk_width):
            incidence = np.zeros(
                (len(sets), min(chunk_width, num_shared - start)), np.float32
            )
            in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
            incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
            intersection += incidence[: len(left)] @ incidence[-len(right) :].T
        return (
            intersection
            / (sizes[: len(left), None] + sizes[-len(right) :] - intersection)
            >= self.threshold
        )

    def centre(self, items: Sequence[bytes]) -> bytes:
        shingles, counts = np.unique(
            np.frombuffer(b"".join(items), np.uint64), return_counts=True
        )
        return shingles[2 * counts > len(items)].tobytes()

    def is_central(self, item: bytes, centre: bytes) -> bool:
        merged = np.sort(np.frombuffer(item + centre, np.uint64))
        intersection = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return intersection / (len(merged) - intersection) > (1 + self.threshold) / 2
