"""Exact substring deduplication across documents, using run-length Burrows-Wheeler indexes.

A whole corpus is too large to index in one task, so the text is first partitioned such that a window (a substring
of the minimum length) lands in the same small shard as its earlier occurrence:

1. Each window selects an anchor (a minimizer) based only on its content, so equal windows have equal anchors. The
   earliest document with an anchor is its *source* (the `host` column), and the later ones are *queries*. Text
   with no shared anchors is not shuffled.
2. Each shard indexes its source text and streams its query text against the index. Matches of at least the minimum
   length are marked for removal. A source with many queries is replicated across shards to spread the load.
3. Queries may share a window that their source lacks. Unmatched text goes through the same steps again, now
   with whole windows as anchors, until none remains.

Hashes are only used for partitioning. Every removal is verified by an index, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    UniqueValues,
    combine_hashes,
    distinct,
    overlapping_chunks,
    concat_ranges,
    run_bounds,
)
from clickloom.llm.blocks import BLOCK_BYTES, Arrays, BlockStore
from clickloom.llm.findings import keyed_texts, join_findings
from clickloom.llm.run_index import RunIndex
from clickloom.llm.tasks import (
    Columns,
    add_columns,
    make_batch_builder,
    materialize_to_scratch,
    stores_only_result,
    unique_column_name,
)
from clickloom.llm.texts import RaggedArray, uint64_windows, text_bytes

SHARD_BYTES = 2 << 20
# Long documents are split into passages of this size, so that no document needs a large index.
_PART_BYTES = 1 << 16
_PASSAGE_SCHEMA = (
    "doc_id bigint, text_hash bigint, part bigint, start bigint, text binary"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, source_id: bigint>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of `text` of at least `min_bytes` that also occur in a document with a smaller `doc_id`.

    Adds `removed_spans` (the maximal removed spans as UTF-8 offsets `start` and exclusive `end`, with the
    `source_id` of an earlier document that contains the span's beginning), `kept_bytes` (the remaining bytes,
    concatenated) and `kept_text` (those bytes decoded, with partial UTF-8 characters dropped).

    Matching uses the full original text, whatever its length, and repeats within one document are kept. Null text
    is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Every row is returned, so empty input gives an empty result. Other columns are
    preserved, unless an added column has the same name.
    """
    if min_bytes < 8:
        raise ValueError(f"Repeats must be at least 8 bytes long, got {min_bytes}")
    candidates = keyed_texts(documents).filter(
        f"doc_id IS NOT NULL AND length(text) >= {min_bytes}"
    )
    temp_col = unique_column_name(documents, "repeats")
    joined = join_findings(
        documents,
        _repeated_spans(candidates, min_bytes, shard_bytes, block_bytes),
        temp_col,
        "left",
    )
    text_with_spans = F.struct(
        text_bytes("text").alias("text"), F.col(temp_col).spans.alias("spans")
    )
    added_schema = f"removed_spans {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    return add_columns(joined, text_with_spans, added_schema, _remove_spans).drop(
        temp_col
    )


@stores_only_result
def _repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> DataFrame:
    """Return `(doc_id, text_hash, spans)` for texts that contain duplicate spans. The spans may overlap."""
    blocks = BlockStore(texts, block_bytes, partial(_split_into_passages, window))
    minimizers = _Minimizers(window, max(8, window * 16 // 25), 0)
    matches = []
    for iteration in count(1):
        sources = blocks.pool(
            minimizers.claims, _resolve_anchor_sources, minimizers.density
        )
        segments = materialize_to_scratch(
            blocks.map(
                f"{_PASSAGE_SCHEMA}, host bigint, is_host boolean",
                minimizers.shared_stretches,
                sources,
            )
        )
        match_results = materialize_to_scratch(
            _match_in_shards(segments, window, shard_bytes)
        )
        matches.append(match_results.filter("source_id < doc_id"))
        unmatched = match_results.filter("source_id IS NULL").drop("end", "source_id")
        if unmatched.isEmpty():
            break
        blocks = BlockStore(unmatched, block_bytes // 4)
        minimizers = _Minimizers(window, window, iteration)
    spans = F.expr("collect_set(struct(start, end, source_id)) AS spans")
    return reduce(DataFrame.union, matches).groupBy("doc_id", "text_hash").agg(spans)


def _split_into_passages(window: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Split texts into overlapping passages, each identified within its document id by a short hash, `part`."""
    full_texts = RaggedArray.of_bytes(texts["text"])
    row, starts, lengths = overlapping_chunks(
        full_texts.lengths, _PART_BYTES, window - 1
    )
    text_hash = texts["text_hash"].to_numpy()[row]
    part = (
        combine_hashes(text_hash.view(np.uint64), starts.view(np.uint64)) >> 48
    ).view(np.int64)
    passages = (
        texts["text"]
        if len(row) == len(texts)
        else full_texts.excerpts(full_texts.offsets[row] + starts, lengths).to_binary()
    )
    columns = {
        "doc_id": texts["doc_id"].take(row),
        "text_hash": text_hash,
        "part": part,
        "start": starts,
        "text": passages,
    }
    return pa.record_batch(columns)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class _Minimizers:
    """Selects each window's minimizer: the substring of `length` bytes whose first eight bytes hash lowest."""

    window: int
    length: int
    seed: int

    @property
    def density(self) -> float:
        """The expected number of anchors per window."""
        return 2 / (self.window - self.length + 2)

    def claims(self, block: pa.Table) -> Arrays:
        """Return each distinct anchor, its earliest passage in the block, and whether another passage shares it."""
        runs = self._runs(block)
        anchors = distinct(runs.anchor)
        doc_id, part = (block[name].to_numpy()[runs.row] for name in ("doc_id", "part"))
        return anchors.values, *_first_occurrence_per_anchor(
            anchors, doc_id, part, np.zeros(len(part), bool)
        )

    def shared_stretches(
        self, block: pa.Table, anchor_sources: list[Arrays]
    ) -> Columns:
        """Return the maximal segments of consecutive windows whose anchors are shared and have the same source."""
        runs = self._runs(block)
        anchor_idx = distinct(runs.anchor).inverse
        source_id, source_part, shared = (
            column[anchor_idx] for column in anchor_sources[0]
        )
        first, end = run_bounds(runs.row, source_id, source_part, shared)
        first, last = first[shared[first] == 1], end[shared[first] == 1] - 1
        row = runs.row[first]
        start = runs.start[first]
        texts = RaggedArray.of_bytes(block["text"])
        lengths = runs.start[last] + runs.windows[last] + self.window - 1 - start
        doc_id, text_hash, part, offset = (
            block.column(index).to_numpy()[row] for index in range(4)
        )
        source_id = source_id[first]
        source_part = source_part[first]
        source_key = combine_hashes(
            source_id.view(np.uint64), source_part.view(np.uint64)
        ).view(np.int64)
        text = [
            texts.values[pos : pos + size].tobytes()
            for pos, size in zip(texts.offsets[row] + start, lengths)
        ]
        return (
            doc_id,
            text_hash,
            part,
            offset + start,
            text,
            source_key,
            (source_id == doc_id) & (source_part == part),
        )

    def _runs(self, block: pa.Table) -> _AnchorRuns:
        return _AnchorRuns(*map(np.concatenate, zip(*self._runs_by_slab(block))))

    def _runs_by_slab(self, block: pa.Table) -> Iterator[_AnchorRuns]:
        row_offset = 0
        num_candidates = self.window - self.length + 1
        position_mask = np.uint64(0xFFFFFFFF)
        for texts in map(RaggedArray.of_bytes, block["text"].chunks):
            packed_bytes = uint64_windows(texts.values)
            min_keys = packed_bytes * np.uint64(0x9E3779B97F4A7C15)
            covered = 1
            min_keys &= ~position_mask
            min_keys |= np.arange(len(packed_bytes), dtype=np.uint64)
            while covered < num_candidates:
                shift = min(covered, num_candidates - covered)
                min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
                covered = covered + shift
            min_positions = np.pad(min_keys.astype(np.int32), (0, num_candidates - 1))
            min_positions[
                concat_ranges(
                    texts.offsets[1:] - self.window + 1,
                    np.full(len(texts), self.window - 1),
                )
            ] = -1
            starts, ends = run_bounds(min_positions)
            starts, ends = (
                starts[min_positions[starts] >= 0],
                ends[min_positions[starts] >= 0],
            )
            positions = min_positions[starts].astype(np.int64)
            anchor = np.full(len(starts), self.seed, np.uint64)
            for offset in (*range(0, self.length - 8, 8), self.length - 8):
                anchor = combine_hashes(anchor, packed_bytes[positions + offset])
            row = texts.row_at(starts)
            yield _AnchorRuns(
                row_offset + row, starts - texts.offsets[row], ends - starts, anchor
            )
            row_offset += len(texts)


def _first_occurrence_per_anchor(
    anchors: UniqueValues, doc_id: np.ndarray, part: np.ndarray, shared: np.ndarray
) -> Arrays:
    """Return each anchor's minimum `(doc_id, part)`, and whether it is already `shared` or in another passage."""
    anchor_idx = anchors.inverse
    first_id, first_part = np.full((2, len(anchors.values)), np.iinfo(np.int64).max)
    np.minimum.at(first_id, anchor_idx, doc_id)
    in_first_doc = doc_id == first_id[anchor_idx]
    np.minimum.at(first_part, anchor_idx[in_first_doc], part[in_first_doc])
    is_shared = np.zeros(len(anchors.values), bool)
    is_shared[
        anchor_idx[(shared == 1) | ~in_first_doc | (part != first_part[anchor_idx])]
    ] = True
    return first_id, first_part, is_shared


def _resolve_anchor_sources(anchors: UniqueValues, *claims: np.ndarray) -> Arrays:
    """Return the source of each shared anchor. The many unshared anchors get zeros, which compress well."""
    source_id, source_part, shared = _first_occurrence_per_anchor(anchors, *claims)
    return source_id * shared, source_part * shared, shared


def _match_in_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Split query segments into runs of matched windows, with a `source_id`, and unmatched windows, with `text`."""
    bytes_per_source = materialize_to_scratch(
        segments.groupBy("host").agg(F.expr("sum(length(text)) AS bytes"))
    )
    num_shards = max(
        1,
        math.ceil((bytes_per_source.agg(F.sum("bytes")).first()[0] or 0) / shard_bytes),
    )
    skewed_sources = materialize_to_scratch(
        bytes_per_source.selectExpr(
            "host", f"ceil(2 * bytes / {shard_bytes}) AS lanes"
        ).filter("lanes > 1")
    )
    with_salt_counts = segments.join(skewed_sources, "host", "left").fillna(
        1, ["lanes"]
    )
    queries = with_salt_counts.filter("NOT is_host").withColumn(
        "lane", F.expr("pmod(xxhash64(doc_id, text_hash, start), lanes)")
    )
    sources = with_salt_counts.filter("is_host").withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    sharded = sources.unionByName(queries).withColumn(
        "shard", F.expr(f"pmod(hash(host) + lane, {num_shards})")
    )
    schema = f"{_PASSAGE_SCHEMA}, end bigint, source_id bigint"
    build_batch = make_batch_builder(segments.sparkSession, schema)

    def match_shard(shard: pa.Table) -> pa.Table:
        return pa.table(build_batch(_match_shard(shard, window)))

    # Deduplicate first: duplicate input rows produce identical segments, which salting cannot spread across shards.
    return (
        sharded.drop("host", "lane", "lanes")
        .distinct()
        .groupBy("shard")
        .applyInArrow(match_shard, schema)
    )


def _match_shard(shard: pa.Table, window: int) -> Columns:
    is_source = shard["is_host"].to_numpy()
    sources = shard.filter(is_source)
    queries = shard.filter(~is_source)
    index = RunIndex(RaggedArray.of_bytes(sources["text"]), window)
    texts = RaggedArray.of_bytes(queries["text"])
    match_lengths, match_positions = index.matching_statistics(texts)
    state = (match_lengths >= window).astype(np.int8)
    state[
        concat_ranges(texts.offsets[1:] - window + 1, np.full(len(texts), window - 1))
    ] = -1
    starts, ends = run_bounds(state)
    starts, sizes = (
        starts[state[starts] >= 0],
        (ends - starts + window - 1)[state[starts] >= 0],
    )
    row = texts.row_at(starts)
    unmatched = state[starts] == 0
    doc_id, text_hash, part, start = (
        queries[name].to_numpy()[row]
        for name in ("doc_id", "text_hash", "part", "start")
    )
    start += starts - texts.offsets[row]
    source_id = pa.array(
        sources["doc_id"].to_numpy()[index.text_at(match_positions[starts])],
        mask=unmatched,
    )
    unmatched_text = texts.excerpts(starts, sizes * unmatched).to_binary()
    return doc_id, text_hash, part, start, unmatched_text, start + sizes, source_id


def _remove_spans(marked: pa.StructArray) -> Columns:
    """Merge each text's overlapping or adjacent spans, and remove them from the text."""
    removed_spans, kept_bytes = [], []
    for text, spans in zip(
        marked.field("text").to_pylist(), marked.field("spans").to_pylist()
    ):
        merged_spans, pieces, position = [], [], 0
        for span in sorted(
            spans or (), key=lambda span: (span["start"], span["source_id"])
        ):
            if not merged_spans or span["start"] > position:
                pieces.append(text[position : span["start"]])
                merged_spans.append(span)
            position = merged_spans[-1]["end"] = max(position, span["end"])
        removed_spans.append(merged_spans)
        kept_bytes.append(b"".join([*pieces, text[position:]]))
    return (
        removed_spans,
        kept_bytes,
        [data.decode(errors="ignore") for data in kept_bytes],
    )
