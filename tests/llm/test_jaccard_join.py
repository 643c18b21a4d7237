import random
from itertools import combinations

from clickloom.llm import queries
from clickloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    reference_components,
    split_words,
    random_text,
    read_stored_rows,
    table,
)


def brute_force_dedup(rows):
    doc_words = [
        split_words(text) if doc_id is not None else [] for doc_id, text in rows
    ]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in doc_words
    ]
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 5 * overlap >= 4 * (len(left) + len(right) - overlap)
    )
    return reference_components([doc_id for doc_id, _ in rows], edges)


def test_handles_edge_case_rows_and_transitive_duplicates(spark):
    base = random_text(1, 104)
    long_text = random_text(2, 30_000)
    rows = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (50 - n_edits, replace_words(base, range(10, 10 + 10 * n_edits, 10)))
        for n_edits in range(8)
    ]
    rows += [
        (None, base),
        (60, base.upper().replace("É", "é")),
        (61, long_text),
        (62, replace_words(long_text, range(0, 30_000, 100))),
    ]
    rows += [
        (70, random_text(3, 40)),
        (70, random_text(3, 40)),
        (70, random_text(4, 40)),
        (-(2**62), random_text(4, 40)),
    ]
    docs_df = table(spark, rows, clashing=["id", "node", "class_id", "digest"])
    assert_rows(
        near_duplicate_classes(docs_df, JoinSettings(recall=0.9999)),
        brute_force_dedup(rows),
    )


def test_handles_large_near_duplicate_cluster_and_shared_boilerplate(spark):
    rng = random.Random(1)
    base = random_text(1, 200)
    boilerplate = random_text(2, 60)
    rows = [
        (doc_id, replace_words(base, rng.sample(range(200), doc_id % 5), f"e{doc_id}_"))
        for doc_id in range(150)
    ]
    rows += [
        (doc_id, f"{boilerplate} {random_text(doc_id, 50)}")
        for doc_id in range(200, 400)
    ]
    settings = JoinSettings(recall=0.999, bucket_rows=8, tile_rows=32)
    assert_rows(
        near_duplicate_classes(table(spark, rows), settings), brute_force_dedup(rows)
    )


def test_meets_recall_at_threshold_without_false_positives(spark):
    rows = []
    for pair_id in range(600):
        words = random_text(pair_id, 104).split()
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 if pair_id < 500 else 83])),
        ]
    duplicate_ids = [
        row.doc_id
        for row in near_duplicate_classes(table(spark, rows))
        .filter("NOT kept")
        .collect()
    ]
    assert max(duplicate_ids) < 1000 and len(duplicate_ids) >= 0.97 * 500


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (3, replace_words(text, [50])),
        (3, replace_words(text, [50])),
        (4, None),
        (None, text),
        (9, random_text(2, 9)),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, clashing=["kept", "kept_row"])
    )
    assert_rows(deduplicated_df, [(*row, "extra", "extra") for row in rows[2:]])


def test_empty_table_returns_no_rows(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_full_corpus(spark, small_shop):
    expected = brute_force_dedup(
        read_stored_rows(small_shop, "documents", "doc_id", "text")
    )
    assert_rows(queries.text_duplicates(spark, small_shop), expected)
