import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.run_index import RunIndex
from clickloom.llm.texts import RaggedArray
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    random_text,
    read_stored_rows,
    table,
)


def brute_force_remove_repeats(rows, size=50):
    """Yield `(doc_id, removed spans, kept bytes)` by mapping each `size`-byte substring to its lowest document ID."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - size + 1):
            first_doc_ids.setdefault(data[start : start + size], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + size]] < doc_id
            ):
                removal_mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def check(spark, rows, size=50, **options):
    result = remove_repeats(
        table(spark, rows, clashing=["repeats", "computed", "kept_text"]),
        size,
        **options,
    ).collect()
    actual = [
        (row.doc_id, [span[:2] for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result
    ]
    assert_rows(actual, brute_force_remove_repeats(rows, size))
    for row in result:
        assert (
            row.repeats == row.computed == "extra"
            and row.kept_text == row.kept_bytes.decode(errors="ignore")
        )
        for start, _, source_id in row.removed_spans:
            span_prefix = row.text.encode()[start : start + size]
            assert source_id < row.doc_id
            assert any(
                doc_id == source_id and span_prefix in text.encode()
                for doc_id, text in rows
            )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1, max_size=4),
    st.lists(st.text("abc\x00")),
)
def test_matching_statistics_returns_longest_matches(texts, patterns):
    patterns.append("".join(texts) * 20)
    index = RunIndex(RaggedArray.of_bytes(pa.array(texts)), horizon=8)
    lengths, sources = index.matching_statistics(
        RaggedArray.of_bytes(pa.array(patterns))
    )
    suffixes = [
        pattern[start:] for pattern in patterns for start in range(len(pattern))
    ]
    for suffix, length, text_index in zip(
        suffixes, lengths, index.text_at(sources), strict=True
    ):
        longest = max(
            size
            for size in range(min(8, len(suffix)) + 1)
            if any(suffix[:size] in text for text in texts)
        )
        assert min(length, 8) == longest and suffix[:length] in texts[text_index]


def test_duplicate_texts_add_few_index_runs():
    single_index, duplicated_index = (
        RunIndex(RaggedArray.of_bytes(pa.array([random_text(1, 200)] * copies)), 50)
        for copies in (1, 50)
    )
    assert duplicated_index.runs < single_index.runs + 5


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 30, "abcdefgh")
    long_text = random_text(2, 20_000)
    rows = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (20, f"<{passage}>"),
        (21, f"[{passage[:49]}]"),
        (22, f"({passage[:50]})"),
        (23, passage[60:110]),
    ]
    rows += [
        (24, passage[:25]),
        (25, passage[25:60]),
        (None, passage),
        (None, passage),
        (-(2**62), passage[100:170]),
    ]
    rows += [
        (30, random_text(3, 20) * 3),
        (30, random_text(3, 20)),
        (31, random_text(3, 20)),
        (31, random_text(3, 20)),
    ]
    rows += [(40, "é" + random_text(4, 20) + "é"), (41, "ũ" + random_text(4, 20) + "è")]
    rows += [
        (50, long_text),
        (2**62, replace_words(long_text, range(0, 20_000, 999))),
        (60, "z" * 140_000),
        (61, "z" * 70_000),
    ]
    check(spark, rows)


def test_removes_cross_shard_repeats_absent_from_first_matching_document(spark):
    rng = random.Random(5)
    shared_text = random_text(1, 6)
    affixes = [random_text(10 + i, 3) for i in range(12)]
    rows = [
        (doc_id, f"{rng.choice(affixes)} {shared_text} {rng.choice(affixes)}")
        for doc_id in range(300)
    ]
    check(spark, rows, shard_bytes=3000, block_bytes=8000)


def test_handles_highly_repetitive_text(spark):
    rng = np.random.default_rng(3)
    rows = [
        (int(rng.integers(150)), "".join(rng.choice(["a", "b"], rng.integers(90))))
        for _ in range(200)
    ]
    check(spark, rows, size=14, shard_bytes=5000, block_bytes=8000)


def test_handles_tables_without_repeats(spark):
    check(spark, [])
    check(spark, [(1, random_text(1, 50)), (2, random_text(2, 50))])


def test_query_matches_brute_force_on_full_corpus(spark, small_shop):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(
        read_stored_rows(small_shop, "documents", "doc_id", "text")
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, small_shop), expected)
