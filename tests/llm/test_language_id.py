import zlib

import numpy as np
import pytest

from clickloom.llm import queries
from clickloom.llm.language_id import fit_dictionaries, identify_languages
from tests.comparing import assert_rows
from tests.llm.corpus import random_text, read_stored_rows, table

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages, each with its own 60-word vocabulary.
WORDS = {"xx": random_text(1, 60).split(), "yy": random_text(2, 60).split()}


def generate_text(language, seed, n_words=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS[language], n_words))


@pytest.fixture(scope="module")
def examples():
    return [
        (generate_text(language, seed), language)
        for language in WORDS
        for seed in range(20)
    ]


def test_handles_edge_case_rows_and_low_confidence_predictions(spark, examples):
    invalid_rows = [(None, "zz"), ("123 ...", "zz"), (generate_text("xx", 1), None)]
    dictionaries = fit_dictionaries(
        table(
            spark,
            examples + invalid_rows,
            LABELLED_SCHEMA,
            clashing=["rank", "excerpt"],
        )
    )
    assert sorted(dictionaries) == ["xx", "yy"]
    mostly_yy = f"{generate_text('xx', 3, 2000)} {generate_text('yy', 4, 100_000)}"
    expected = [
        (generate_text("xx", 99), "xx", False),
        (generate_text("xx", 99), "xx", False),
        (mostly_yy, "yy", False),
    ]
    expected += [
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 🙂", "und", True),
        ("日本語", "xx", True),
    ]
    docs_df = table(
        spark,
        [row[:1] for row in expected],
        "text string",
        clashing=["score", "computed"],
    )
    predictions_df = identify_languages(docs_df, dictionaries)
    assert_rows(predictions_df.select("text", "lang_pred", "rejected"), expected)
    assert all(
        0 <= row.score <= 1 and row.computed == "extra"
        for row in predictions_df.collect()
    )


def test_sampling_ignores_row_order_and_duplicates(spark, examples):
    duplicated_df = table(spark, examples[::-1] + examples[:1] * 500, LABELLED_SCHEMA)
    assert fit_dictionaries(duplicated_df, sample_rows=5) == fit_dictionaries(
        table(spark, examples, LABELLED_SCHEMA), sample_rows=5
    )


def test_handles_zero_one_and_too_many_languages(spark, examples):
    docs_df = table(spark, [(1, generate_text("xx", 99))])
    assert fit_dictionaries(table(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_languages(docs_df, {}).first()[2:] == ("und", 0.0, True)
    single_language_model = fit_dictionaries(
        table(spark, examples[:20], LABELLED_SCHEMA)
    )
    assert not identify_languages(docs_df, single_language_model).first().rejected
    assert identify_languages(table(spark, []), single_language_model).collect() == []
    with pytest.raises(ValueError):
        fit_dictionaries(table(spark, examples, LABELLED_SCHEMA), max_languages=1)


def test_query_is_accurate_on_held_out_documents(spark, medium_shop):
    labels = dict(read_stored_rows(medium_shop, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, medium_shop).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.05


@pytest.mark.parametrize("chars", [30, 200])
def test_short_held_out_texts_are_classified_correctly_and_not_rejected(
    spark, medium_shop, chars
):
    rows = read_stored_rows(medium_shop, "documents", "text", "lang")
    dictionaries = fit_dictionaries(table(spark, rows[::2], LABELLED_SCHEMA))
    truncated_df = table(
        spark,
        [(text[:chars], lang) for text, lang in rows[1::2] if len(text or "") >= chars],
        LABELLED_SCHEMA,
    )
    predictions = identify_languages(truncated_df, dictionaries).collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in predictions])
        >= 0.95
    )
