import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    random_text,
    read_stored_rows,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"
word_lists = st.lists(st.integers(2, 5), min_size=1, max_size=15)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = scores[row, column] + (2 if item[row] == passage[column] else -1)
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    return scores.max()


@settings(deadline=None, database=None)
@given(word_lists, word_lists)
def test_smith_waterman_matches_reference(item, passage):
    (score,), (start,), (end,) = smith_waterman(np.array([item]), np.array([passage]))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_finds_exact_edited_and_partial_matches_in_single_or_multiple_passes(spark):
    item = random_text(1, 40)
    short_item = random_text(2, 8)
    long_item = random_text(3, 1000)
    words = item.split()
    passages = {
        1: item,
        2: "“" + item.upper().replace(" ", ", ") + "”",
        3: replace_words(item, range(2, 39, 3)),
        4: " ".join([*words[:10], "added", "words", *words[10:20], *words[23:]]),
        5: " ".join(words[5:18]),
        6: short_item,
        7: " ".join(long_item.split()[490:510]),
        8: " ".join(words[5:12]),
        9: " ".join(reversed(words)),
    }
    rows = [
        (key, f"{random_text(100 + key, 30)} {text} {random_text(200 + key, 30)}")
        for key, text in passages.items()
    ]
    docs_df = table(spark, [*rows, (10, f"{random_text(10, 200_000)} {item}")])
    benchmark_df = table(
        spark, [(1, item), (2, short_item), (3, long_item)], ITEMS_SCHEMA
    )
    expected = [
        (1, 1, 80, 30, 70),
        (2, 1, 80, 30, 70),
        (3, 1, 41, 30, 70),
        (4, 1, 69, 30, 69),
        (5, 1, 26, 30, 43),
    ]
    expected += [(6, 2, 16, 30, 38), (7, 3, 40, 30, 50), (10, 1, 80, 200_000, 200_040)]
    for max_bytes in (1 << 20, 3000):
        leaks_df = find_leaks(docs_df, benchmark_df, benchmark_bytes=max_bytes)
        assert_rows(
            leaks_df.select("doc_id", "item_id", "score", "first_word", "end_word"),
            expected,
        )


def test_detects_item_present_in_every_document(spark):
    item = random_text(1, 20)
    docs_df = table(spark, [(doc_id, item) for doc_id in range(300)])
    assert (
        drop_contaminated(docs_df, table(spark, [(1, item)], ITEMS_SCHEMA)).count() == 0
    )


def test_handles_edge_case_rows(spark):
    item = random_text(1, 20)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(2, 20)),
        (None, random_text(3, 20)),
        (30, item[:60]),
        (31, item[-60:]),
    ]
    contaminated = [(20, item), (21, item), (21, item), (None, item)]
    docs_df = table(
        spark, clean + contaminated, clashing=["leak", "text_hash", "score"]
    )
    benchmark_df = table(
        spark,
        [(7, item), (7, item), (8, item), (None, item), *enumerate(EDGE_CASE_TEXTS)],
        ITEMS_SCHEMA,
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "text", "leak", "n_items", "item_id", "score"
    )
    expected = [(*row, "extra", 0, None, None) for row in clean] + [
        (*row, "extra", 3, 8, 40) for row in contaminated
    ]
    assert_rows(flagged_df, expected)
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *["extra"] * 3) for row in clean],
    )


def test_handles_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        find_leaks(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect() == []
    )
    assert (
        not flag_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
    )


def test_query_flags_only_documents_with_benchmark_ngram_overlap(spark, medium_shop):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_stored_rows(medium_shop, "benchmark", "text")
        )
    )
    documents = read_stored_rows(medium_shop, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, medium_shop).select("doc_id", "contaminated"),
        expected,
    )


def test_batching_hits_for_shared_seeds_does_not_change_results(spark):
    preamble = random_text(900, 20)
    items_df = table(
        spark,
        [(n, f"{preamble} {random_text(901 + n, 15)}") for n in range(30)],
        "item_id bigint, text string",
    )
    rows = [
        (
            n,
            f"{random_text(1000 + n, 300)} {preamble} {random_text(901 + n, 15)} {preamble}",
        )
        for n in range(8)
    ]
    docs_df = table(spark, [*rows, (8, random_text(1008, 300))])
    baseline = sorted(find_leaks(docs_df, items_df).collect())
    assert {(row.doc_id, row.item_id) for row in baseline} == {
        (doc, item) for doc in range(8) for item in range(30)
    }
    assert all((row.similarity == 1) == (row.doc_id == row.item_id) for row in baseline)
    assert (
        sorted(find_leaks(docs_df, items_df, LeakSettings(hits_at_once=100)).collect())
        == baseline
    )
