"""Text scoring with an n-gram language model, implemented as a weighted automaton with failure arcs.

The model contains every n-gram in the training texts, so it grows with the corpus and always stays distributed.
Each block of texts fetches the global counts of its own n-grams, which cover all states and arcs it can reach,
then compiles and traverses that part of the automaton.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    UniqueValues,
    combine_hashes,
    distinct,
    lengths_to_offsets,
)
from clickloom.llm.blocks import BLOCK_BYTES, Arrays, BlockStore, totals
from clickloom.llm.tasks import Columns
from clickloom.llm.texts import text_bytes, word_hashes

# End-of-text token. In an n-gram history, it also marks the start of the next text.
_END_TOKEN = np.uint64(1)
_ROOT = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), interpolating each n-gram order with the next lower order.

    P(w | h) = s * c(hw) / c(h) + (1 - s) * P(w | h without its first word), where s = trust * c(h) / (c(h) + prior).
    """

    trust: float = 0.5
    prior: float = 20.0

    def __post_init__(self):
        if not (0 <= self.trust <= 1 and self.prior > 0):
            raise ValueError(
                f"Smoothing needs a trust from 0 to 1 and a positive prior, got {self}"
            )


def score_texts(
    documents: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the `(doc_id, text)` rows that match `train_filter`, then score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The result contains
    `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under an add-one unigram model, with one extra entry for all unknown words) and `score` (log10
    probability under the full model, which backs off to those unigrams). N-grams are identified by 64-bit hashes.

    A null or empty text consists of only the end token, and long texts are not truncated. A null `train_filter` is
    treated as false. Every row is counted and scored, including duplicates and rows with a null id. All scores are 0
    if there are no training rows, and empty input produces an empty result. Other columns are ignored.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, got {order}")
    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(train_filter, F.lit(False)).alias("trained_on"),
        text_bytes("text").alias("text"),
    )
    blocks = BlockStore(rows, block_bytes)
    counts = [
        blocks.pool(
            partial(_count_block_ngrams, length),
            _sum_counts,
            min(0.05 * length, 0.2),
            _count_tokens_and_types,
        )
        for length in range(1, order + 1)
    ]
    train_tokens, vocab_size = totals(counts[0], 2)

    def score_block(block: pa.Table, global_counts: list[Arrays]) -> Columns:
        stream = _TokenStream(block)
        automaton = _BackoffAutomaton(
            stream,
            [arrays[0] for arrays in global_counts if arrays],
            train_tokens + vocab_size,
            smoothing,
        )
        return (
            block["doc_id"].combine_chunks(),
            block["trained_on"].combine_chunks(),
            stream.lengths,
            stream.sum_by_text(
                (automaton.count[automaton.labels] > 0).astype(np.int64)
            ),
            np.full(len(block), train_tokens),
            stream.sum_by_text(automaton.arc_weight[automaton.labels]),
            stream.sum_by_text(automaton.traverse()),
        )

    schema = (
        "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    return blocks.map(schema, score_block, *counts)


class _TokenStream:
    """A block's texts as one token sequence: a leading sentinel end token, then each text's words and end token."""

    def __init__(self, block: pa.Table):
        word_chunks = [word_hashes(chunk) for chunk in block["text"].chunks]
        self.lengths = np.concatenate([chunk.lengths for chunk in word_chunks]) + 1
        self.tokens = np.concatenate(
            [
                [_END_TOKEN],
                *(
                    np.insert(chunk.values, chunk.offsets[1:], _END_TOKEN)
                    for chunk in word_chunks
                ),
            ]
        )
        self.trained_on = np.concatenate(
            [[False], np.repeat(block["trained_on"].to_numpy(), self.lengths)]
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and hashes for n = 1, 2, ..., without crossing text boundaries."""
        positions = np.arange(len(self.tokens))
        hashes = self.tokens
        extendable = positions < len(self.tokens) - 1
        while True:
            yield positions, hashes
            positions = positions[extendable] + 1
            last_tokens = self.tokens[positions]
            hashes = combine_hashes(hashes[extendable], last_tokens)
            extendable = last_tokens != _END_TOKEN

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], lengths_to_offsets(self.lengths)[:-1])


def _count_block_ngrams(length: int, block: pa.Table) -> Arrays:
    stream = _TokenStream(block)
    positions, hashes = next(islice(stream.ngrams(), length - 1, None))
    ngrams = distinct(hashes)
    return ngrams.values, np.bincount(
        ngrams.inverse[stream.trained_on[positions]], minlength=len(ngrams.values)
    )


def _sum_counts(keys: UniqueValues, counts: np.ndarray) -> Arrays:
    return [np.bincount(keys.inverse, counts).astype(np.int64)]


def _count_tokens_and_types(counts: np.ndarray) -> Sequence[int]:
    return int(counts.sum()), int(np.count_nonzero(counts))


class _BackoffAutomaton:
    """The part of the backoff automaton that is reachable from a token stream.

    Each word, and each longer n-gram seen in training, has a 1-based id. The id identifies both the arc that consumes
    the n-gram's last word and the state whose history is that n-gram. A word's id is also its label.
    """

    def __init__(
        self,
        stream: _TokenStream,
        counts: Arrays,
        tokens_plus_types: int,
        smoothing: Smoothing,
    ):
        self._order = len(counts)
        ngrams_by_order = stream.ngrams()
        words = distinct(next(ngrams_by_order)[1])
        self.labels = words.inverse + 1
        self._alphabet = len(words.values) + 1
        self.count = np.concatenate(
            [[0], counts[0], *(count[count > 0] for count in counts[1:])]
        )
        count_weight = smoothing.trust / (self.count + smoothing.prior)
        backoff_weight = 1 - count_weight * self.count
        probability = (self.count + 1) / (tokens_plus_types + 1)
        self._target, self._failure = np.arange(len(self.count)), np.full(
            len(self.count), _ROOT
        )
        if self._order == 1:
            self._target[:] = _ROOT
        arc_keys = np.arange(len(self.count))

        id_by_end_pos = self.labels.copy()
        next_id = self._alphabet
        for length, (count, (positions, hashes)) in enumerate(
            zip(counts[1:], ngrams_by_order), 2
        ):
            ngrams, seen = distinct(hashes), count > 0
            end_pos = positions[ngrams.first[seen]]
            arcs = slice(next_id, next_id + len(end_pos))
            source = id_by_end_pos[end_pos - 1]
            label = self.labels[end_pos]
            suffix = id_by_end_pos[end_pos]
            arc_keys[arcs] = source * self._alphabet + label
            probability[arcs] = (
                count_weight[source] * count[seen]
                + backoff_weight[source] * probability[suffix]
            )
            is_history = (stream.tokens[end_pos] != _END_TOKEN) & (length < self._order)
            self._target[arcs] = np.where(
                is_history, self._target[arcs], self._target[suffix]
            )
            self._failure[arcs] = suffix
            id_by_end_pos[positions] = (next_id + np.cumsum(seen) - 1)[ngrams.inverse]
            next_id = arcs.stop
        self._arcs = pd.Index(arc_keys[self._alphabet :])
        self.arc_weight = np.log10(probability)
        self._failure_weight = np.log10(backoff_weight)

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass over the stream.

        The stream is split into vectorized lanes. A state depends only on the last `order - 1` tokens, so each lane
        starts from the root that many tokens early and reaches the correct state by the start of its own segment.
        """
        warmup = self._order - 1
        num_tokens = len(self.labels)
        starts = np.arange(0, num_tokens, _LANE_TOKENS)
        states = np.full(len(starts), _ROOT)
        weights = np.empty((warmup + _LANE_TOKENS, len(starts)))
        for step in range(warmup + _LANE_TOKENS):
            states, weights[step] = self._advance(
                states, self.labels.take(starts + step - warmup, mode="clip")
            )
        return weights[warmup:].T.ravel()[:num_tokens]

    def _advance(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per lane, following failure arcs until a state has a matching arc. The root always has one."""
        arcs = labels.copy()
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes := lanes[states[lanes] != _ROOT]):
            arc_idx = self._arcs.get_indexer(
                states[lanes] * self._alphabet + labels[lanes]
            )
            arcs[lanes[arc_idx >= 0]] = arc_idx[arc_idx >= 0] + self._alphabet
            lanes = lanes[arc_idx < 0]
            weights[lanes] += self._failure_weight[states[lanes]]
            states[lanes] = self._failure[states[lanes]]
        return self._target[arcs], weights + self.arc_weight[arcs]
