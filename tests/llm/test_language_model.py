import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.language_model import Smoothing, score_texts
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_words,
    random_text,
    read_stored_rows,
    table,
)

ROWS_SCHEMA = "doc_id bigint, text string, learn boolean"
BOUNDARY = "boundary"


def recursive_reference_scores(rows, order=3, smoothing=Smoothing()):
    """Yield expected scores by applying the smoothing formula to each token directly, without the automaton."""
    counts = Counter()
    for tokens in (
        [BOUNDARY, *split_words(text), BOUNDARY]
        for _, text, is_train in rows
        if is_train
    ):
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[start:end]) for start in range(max(0, end - order), end)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + len(unigram_counts) + 1)
        context_count = counts[ngram[:-1]]
        weight = smoothing.trust * context_count / (context_count + smoothing.prior)
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    for doc_id, text, is_train in rows:
        tokens = [BOUNDARY, *split_words(text), BOUNDARY]
        ngrams = [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]
        base_score, score = (
            sum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield doc_id, bool(is_train), len(ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in ngrams
        ), total, base_score, score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_matches_reference_on_edge_case_rows(spark, order):
    rows = [(i, random_text(i, 40, "ab")[: 9 * i], i % 3 > 0) for i in range(40)]
    rows += [
        (100 + i, text, is_train)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for is_train in (True, None)
    ]
    rows += [
        (None, "no id", True),
        rows[7],
        rows[7],
        (200, random_text(1, 20_000, "ab"), True),
        (201, "x" * 99_999, False),
    ]
    docs_df = table(
        spark, rows, ROWS_SCHEMA, clashing=["score", "trained_on", "address", "content"]
    )
    assert_rows(
        score_texts(docs_df, F.col("learn"), order, block_bytes=8000),
        recursive_reference_scores(rows, order),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "never seen", False)], [(1, None, True), (2, "", True)]]
)
def test_handles_empty_training_data(spark, rows):
    assert_rows(
        score_texts(table(spark, rows, ROWS_SCHEMA), F.col("learn")),
        recursive_reference_scores(rows),
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(1)
    phrases = [random_text(seed, 4) for seed in range(20)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(41)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    rows = [
        (-1, shuffled_text, False),
        *((doc_id, text, doc_id > 0) for doc_id, text in enumerate(texts)),
    ]
    shuffled_row, original_row = (
        score_texts(table(spark, rows, ROWS_SCHEMA), F.col("learn"))
        .orderBy("doc_id")
        .take(2)
    )
    assert shuffled_row.base_score == pytest.approx(original_row.base_score)
    assert shuffled_row.score < original_row.base_score < original_row.score


def test_query_matches_reference_on_full_corpus(spark, small_shop):
    documents = read_stored_rows(small_shop, "documents", "doc_id", "text")
    rows = [
        (doc_id, text, zlib.crc32(b"%d" % doc_id) % 7 != 2)
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, not is_train, *rest)
        for doc_id, is_train, *rest in recursive_reference_scores(rows)
    ]
    assert_rows(
        queries.language_model_scores(spark, small_shop).drop("perplexity"), expected
    )
