import numpy as np
import pytest

import corpus_pipeline
from clickloom.llm.tasks import materialize_to_scratch
from tests.llm.corpus import replace_words, random_text, read_stored_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = [
    "score",
    "rejected",
    "kept",
    "kept_text",
    "others",
    "contaminated",
    "decoded",
    "dotted.name",
]


def generate_text(language, seed, n_words=150):
    """Generate text in a synthetic language with a 400-word vocabulary."""
    return " ".join(
        np.random.default_rng(seed).choice(random_text(language, 400).split(), n_words)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(
        spark, [(1, generate_text(1, 500, 30))], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_texts = {i: generate_text(i % 2, i) for i in range(40)} | {
        None: generate_text(0, 90, 30_000)
    }
    passage = " ".join(clean_texts[2].split()[20:90])
    unique_text = generate_text(0, 70)
    dirty_texts = {
        50: None,
        51: "",
        52: "1234 5678",
        60: clean_texts[0],
        61: replace_words(clean_texts[1], [70]),
    }
    dirty_texts |= {
        70: f"{unique_text}|{passage}",
        71: passage,
        80: f"{generate_text(1, 80)} {generate_text(1, 500, 30)}",
    }
    rows = [
        (doc_id, text, f"l{(doc_id or 0) % 2}", None, len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[5],
        *(
            (doc_id, text, None, "planted", None)
            for doc_id, text in dirty_texts.items()
        ),
    ]

    docs_df, dropped_ids = table(spark, rows, DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS), []
    for _, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize_to_scratch(
            stage(spark, docs_df, folder)
        )
        assert docs_df.dtypes[: len(input_df.dtypes)] == input_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[50, 51, 52], [5, 60, 61], [71], [80], []]
    assert (
        input_df.columns
        == table(spark, [], DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS).columns
    )
    result = docs_df.collect()
    assert {row.doc_id: row.text for row in result} == clean_texts | {
        70: f"{unique_text}|"
    }
    for row in result:
        assert (
            row.round_trips
            and row.n_tokens == len(row.token_ids) > 0
            and row.n_chars == len(row.text)
        )
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_deduplicates_stored_corpus_and_retains_most_documents(spark, small_shop):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, small_shop)
        .filter("round_trips")
        .collect()
    ]
    assert (
        len(texts)
        == len(set(texts))
        > 0.8 * len(read_stored_rows(small_shop, "documents", "doc_id"))
    )
