"""Detect benchmark items in training documents, including edited or paraphrased copies.

The search uses seed-and-extend. Seeds are item n-grams that are unlikely to occur by chance. For each seed hit in
a document, the surrounding passage is aligned with the item using word-level Smith-Waterman.

Rarity is estimated from the corpus frequencies of an n-gram's words rather than of the n-gram itself, so an item
that has leaked into a million documents still keeps its seeds.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    combine_hashes,
    overlapping_chunks,
    slices_by_size,
    concat_ranges,
    run_bounds,
)
from clickloom.llm.findings import keyed_texts, join_findings, anti_join_findings
from clickloom.llm.tasks import (
    Columns,
    map_batches,
    chunk_slices,
    materialize_to_scratch,
    unique_column_name,
)
from clickloom.llm.texts import (
    WHITESPACE,
    RaggedArray,
    make_normalization_table,
    text_bytes,
    word_hashes,
)

# Maximum benchmark text per broadcast, to within about one item. Larger benchmarks require multiple passes.
BENCHMARK_BYTES = 16 << 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MAX_SEED_WORDS = 6
# Long items are split into overlapping excerpts to bound the size of each alignment.
_EXCERPT_STEP, _EXCERPT_OVERLAP = 96, 32
_ALIGNMENT_BATCH_SIZE = 1 << 12
_NORMALIZATION_TABLE = make_normalization_table(
    WHITESPACE + string.punctuation.encode()
)
# No-break space, guillemets, inverted marks, general punctuation and CJK punctuation.
_UNICODE_SEPARATORS = "[\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u206f\u3000-\u3003]"
_ALIGNMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, score bigint, similarity double, "
    "first_word bigint, end_word bigint"
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds. A matched word scores 2; a substitution, insertion or deletion costs 1.

    An alignment is a leak if it reaches the score of `sure_words` verbatim words, or reaches both `similarity` times
    the item's maximum score and the score of `min_words` words. `seed_chance` is the maximum probability of a seed
    occurring at a given position in a text of independently sampled words. A task processes about `hits_at_once`
    (position, seed) pairs per batch; this bounds memory usage and does not affect the result.
    """

    sure_words: int = 13
    similarity: float = 0.5
    min_words: int = 6
    seed_chance: float = 1e-8
    hits_at_once: int = 1 << 19


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return the best alignment between each document `(doc_id, text)` and each item `(item_id, text)` it leaks.

    Output columns are `doc_id`, `text_hash` (distinguishes texts that share an id), `item_id`, `score`, `similarity`,
    and the passage's zero-based `first_word` and exclusive `end_word`. Matching ignores case and punctuation.

    Texts are never truncated. Null or empty texts and items shorter than `min_words` never match. Null ids are
    preserved, duplicate rows count once, and ties between passages go to the last one. If either input is empty,
    the result is empty. Other columns are ignored.
    """
    texts_df = keyed_texts(documents)
    items_df = materialize_to_scratch(
        benchmark.select(
            F.col("item_id").cast("bigint"), text_bytes("text").alias("text")
        ).distinct()
    )
    n_passes = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.length("text") + 8)).first()[0] or 0)
            / benchmark_bytes
        ),
    )
    chunks = (
        items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_passes}) = {bucket}"
        ).toArrow()
        for bucket in range(n_passes)
    )
    alignments_df = reduce(
        DataFrame.union,
        (_align_benchmark_chunk(texts_df, chunk, settings) for chunk in chunks),
    )
    best_alignment = F.max(
        F.struct("score", "similarity", "first_word", "end_word")
    ).alias("best")
    group_keys = ("doc_id", "text_hash", "item_id")
    return (
        alignments_df.groupBy(*group_keys)
        .agg(best_alignment)
        .select(*group_keys, "best.*")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add `contaminated`, `n_items` (leaked item count), and the best match's `item_id`, `score` and `similarity`.

    The match columns are null if nothing matches, and ties go to the highest item id. Every row is returned, and
    other columns are preserved unless an added column has the same name. See `find_leaks` for details.
    """
    leak_column = unique_column_name(documents, "leak")
    grouped_leaks = find_leaks(documents, benchmark, settings).groupBy(
        "doc_id", "text_hash"
    )
    summary_df = materialize_to_scratch(
        grouped_leaks.agg(
            F.expr("count(*) AS n_items"),
            F.expr("max(struct(score, similarity, item_id)) AS best"),
        )
    )
    leak = F.col(leak_column)
    new_columns = {
        "contaminated": leak.isNotNull(),
        "n_items": F.coalesce(leak.n_items, F.lit(0)),
    }
    new_columns |= {
        name: leak.best[name] for name in ("item_id", "score", "similarity")
    }
    return (
        join_findings(documents, summary_df, leak_column, "left")
        .withColumns(new_columns)
        .drop(leak_column)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents in which `find_leaks` detects a leak, preserving all columns."""
    contaminated_keys_df = materialize_to_scratch(
        find_leaks(documents, benchmark, settings).select("doc_id", "text_hash")
    )
    return anti_join_findings(documents, contaminated_keys_df)


def _words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    try:
        utf8_texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        utf8_texts = pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
    return word_hashes(
        pc.replace_substring_regex(pc.utf8_lower(utf8_texts), _UNICODE_SEPARATORS, " "),
        _NORMALIZATION_TABLE,
    )


class _HashIndex:
    """Index of sorted hashes, with a prefilter on their leading bits that rejects nearly all non-members."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = min(26, len(hashes).bit_length() + 6)
        self.hashes = hashes
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of probes that pass the prefilter, with each one's offset in `hashes` and match count."""
        candidates = np.flatnonzero(
            self._present[(probes >> self._shift).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self.hashes, probes[candidates], side)
            for side in ("left", "right")
        )
        return candidates, starts, ends - starts


def _align_benchmark_chunk(
    texts_df: DataFrame, items: pa.Table, settings: LeakSettings
) -> DataFrame:
    sc = texts_df.sparkSession.sparkContext
    words = _words(items["text"])
    item_indices, starts, lengths = overlapping_chunks(
        words.lengths, _EXCERPT_STEP, _EXCERPT_OVERLAP
    )
    excerpts = words.excerpts(words.offsets[item_indices] + starts, lengths)
    item_ids = items["item_id"].combine_chunks().take(item_indices)
    index_broadcast = sc.broadcast(
        _SeedIndex(
            item_ids, excerpts, _word_frequencies(texts_df, excerpts.values), settings
        )
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"], 2 << 20)
        ):
            for row_indices, *alignments in index_broadcast.value.leaks_in(
                _words(chunk["text"])
            ):
                yield chunk["doc_id"].take(row_indices), chunk["text_hash"].take(
                    row_indices
                ), *alignments

    alignments_df = materialize_to_scratch(
        map_batches(texts_df, _ALIGNMENT_SCHEMA, search_batches)
    )
    index_broadcast.destroy()
    return alignments_df


def _word_frequencies(texts_df: DataFrame, words: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each given word."""
    vocab, inverse_indices = np.unique(words, return_inverse=True)
    vocab_broadcast = texts_df.sparkSession.sparkContext.broadcast(vocab)
    vocab_size = len(vocab)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            chunk_words, chunk_counts = np.unique(
                _words(chunk).values, return_counts=True
            )
            vocab_indices = np.searchsorted(vocab_broadcast.value, chunk_words)
            in_vocab = vocab_indices < np.searchsorted(
                vocab_broadcast.value, chunk_words, "right"
            )
            counts[vocab_indices[in_vocab]] += chunk_counts[in_vocab]
            counts[vocab_size] += chunk_counts.sum()
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        texts_df.select("text"), "entry bigint, times bigint", count_words
    )
    totals = partial_counts_df.groupBy("entry").sum("times").toArrow()
    counts = np.zeros(vocab_size + 1)
    vocab_broadcast.destroy()
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return counts[inverse_indices] / max(counts[vocab_size], 1)


class _SeedIndex:
    """Benchmark item excerpts, indexed by the shortest rare n-gram starting at each word."""

    def __init__(
        self,
        item_ids: pa.Array,
        excerpts: RaggedArray,
        word_probs: np.ndarray,
        settings: LeakSettings,
    ):
        self._item_ids = item_ids
        self._excerpts = excerpts
        self._settings = settings
        self._lengths = excerpts.lengths
        remaining_words = np.repeat(excerpts.offsets[1:], self._lengths) - np.arange(
            len(excerpts.values)
        )
        needs_seed = np.repeat(self._lengths >= settings.min_words, self._lengths)
        self._lookups = []
        seeds = []
        ngrams = excerpts.values
        ngram_probs = word_probs
        for length in range(2, _MAX_SEED_WORDS + 1):
            ngrams = combine_hashes(ngrams[:-1], excerpts.values[length - 1 :])
            ngram_probs = ngram_probs[:-1] * word_probs[length - 1 :]
            is_rare = (ngram_probs <= settings.seed_chance) | (
                length == _MAX_SEED_WORDS
            )
            starts = np.flatnonzero(
                is_rare & (needs_seed & (remaining_words >= length))[: len(ngrams)]
            )
            starts, needs_seed[starts] = starts[np.argsort(ngrams[starts])], False
            self._lookups.append((_HashIndex(ngrams[starts]), sum(map(len, seeds))))
            seeds.append(starts)
        self._seeds = np.concatenate(seeds)

    def leaks_in(self, words: RaggedArray) -> Iterator[Columns]:
        """Yield `(row, item_id, score, similarity, first_word, end_word)` for alignments that qualify as leaks.

        Thousands of items may share a seed, so hits are processed in batches, which can yield duplicate alignments.
        """
        ngrams, hits = words.values, []
        for length, (hash_index, seed_offset) in enumerate(self._lookups, 2):
            ngrams = combine_hashes(ngrams[:-1], words.values[length - 1 :])
            positions, hit_starts, hit_counts = hash_index.find(ngrams)
            hits.append((positions, seed_offset + hit_starts, hit_counts))
        positions, hit_starts, hit_counts = map(np.concatenate, zip(*hits))
        position_order = np.argsort(positions)
        for batch_slice in slices_by_size(
            hit_counts[position_order], self._settings.hits_at_once
        ):
            batch = position_order[batch_slice]
            seeds = self._seeds[concat_ranges(hit_starts[batch], hit_counts[batch])]
            yield self._leaks_around(
                words, np.repeat(positions[batch], hit_counts[batch]), seeds
            )

    def _leaks_around(
        self, words: RaggedArray, positions: np.ndarray, seeds: np.ndarray
    ) -> Columns:
        row, excerpt, start, end = self._seeded_passages(words, positions, seeds)
        lengths = self._lengths[excerpt]
        alignments = np.zeros((3, len(row)), np.int64)
        length_order = np.argsort(lengths)
        for batch_slice in slices_by_size(lengths[length_order], _ALIGNMENT_BATCH_SIZE):
            batch = length_order[batch_slice]
            items = _pad_sequences(
                self._excerpts.values,
                self._excerpts.offsets[excerpt[batch]],
                lengths[batch],
                0,
            )
            passages = _pad_sequences(
                words.values,
                words.offsets[row[batch]] + start[batch],
                (end - start)[batch],
                1,
            )
            alignments[:, batch] = smith_waterman(items, passages)
        (score, match_start, match_end), settings = alignments, self._settings
        similarity = score / (_MATCH * lengths)
        is_similar = (similarity >= settings.similarity) & (
            score >= _MATCH * settings.min_words
        )
        is_leak = is_similar | (score >= _MATCH * settings.sure_words)
        leak_columns = (
            column[is_leak]
            for column in (score, similarity, start + match_start, start + match_end)
        )
        return row[is_leak], self._item_ids.take(excerpt[is_leak]), *leak_columns

    def _seeded_passages(
        self, words: RaggedArray, positions: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate passages as `(row, excerpt, start, end)`, extended by one excerpt length on each side."""
        row = words.row_at(positions)
        excerpt = self._excerpts.row_at(seeds)
        diagonal = (
            positions - words.offsets[row] - (seeds - self._excerpts.offsets[excerpt])
        )
        candidates = np.array([row, excerpt, diagonal // self._lengths[excerpt]])
        candidates = candidates[:, np.lexsort(candidates)]
        row, excerpt, band = candidates[:, run_bounds(*candidates)[0]]
        length = self._lengths[excerpt]
        return (
            row,
            excerpt,
            np.maximum((band - 1) * length, 0),
            np.minimum((band + 3) * length, words.lengths[row]),
        )


def _pad_sequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    columns = np.arange(lengths.max())
    return np.where(
        columns < lengths[:, None],
        values.take(starts[:, None] + columns, mode="clip"),
        pad_value,
    )


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment of each item with its corresponding passage as `(score, start, end)`.

    Offsets refer to the passage. Each cell packs its score in the high bits and its start in the low bits, so no
    traceback is needed. With a linear gap penalty, gaps along a row are a running maximum, so rows are vectorized.
    """
    score_scale = 1 << 32
    columns = np.arange(passages.shape[1] + 1)
    gap_costs = -_GAP * score_scale * columns
    cells = np.tile(columns, (len(passages), 1))
    best_cells = cells.copy()
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(
            passages == word[:, None], _MATCH * score_scale, _MISMATCH * score_scale
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + _GAP * score_scale), columns[1:]
        )
        cells = np.maximum.accumulate(cells + gap_costs, axis=1) - gap_costs
        np.maximum(best_cells, cells, out=best_cells)
    score, start = np.divmod(best_cells.max(axis=1), score_scale)
    return score, start, best_cells.argmax(axis=1)
