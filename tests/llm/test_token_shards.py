import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import queries
from clickloom.llm.token_shards import write_token_shards
from clickloom.llm.wavelet import WaveletMatrix
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_AND_SYMBOLS,
    random_text,
    read_stored_rows,
    table,
)


def reference_token_layout(rows, tokenizer_name=queries.SHARD_TOKENIZER):
    """Yield `(doc_id, start, token_ids)` for rows in file order, tokenizing each text without chunking."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, token_ids
        start += len(token_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 4), st.integers(0, 70_000)), max_size=300),
    st.data(),
)
def test_wavelet_matrix_queries_match_list_operations(symbols, data):
    matrix = WaveletMatrix.of(np.array(symbols, np.int32))
    assert (
        matrix.expanded().tolist()
        == matrix.access(np.arange(len(symbols))).tolist()
        == symbols
    )
    start, end = sorted(data.draw(st.integers(0, len(symbols))) for _ in range(2))
    for symbol in {*symbols[:5], 3, 99}:
        assert matrix.count(symbol, start, end) == symbols[start:end].count(symbol)
        assert matrix.locate(symbol).tolist() == [
            position for position, value in enumerate(symbols) if value == symbol
        ]


@pytest.mark.parametrize("size", [255, 256, 257, 65_537])
def test_wavelet_matrix_round_trips_at_bit_width_boundaries(size):
    symbols = np.random.default_rng(size).permutation(size)
    assert np.array_equal(WaveletMatrix.of(symbols).expanded(), symbols)


@pytest.mark.parametrize(
    "tokenizer_name", [queries.SHARD_TOKENIZER, "word_bpe_49k.json"]
)
def test_edge_case_rows_are_written_in_order_and_searchable(
    spark, tmp_path, tokenizer_name
):
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> # b", random_text(1, 5000)]
    texts += [random_text(seed, 30, WHITESPACE_AND_SYMBOLS) for seed in range(40)]
    rows = [
        (-(2**62), "first"),
        *enumerate(texts),
        (2**62, "twice"),
        (2**62, "twice"),
        (None, "last"),
    ]
    docs_df = table(spark, rows[::-1], clashing=["ids", "start"])
    output_dir = tmp_path / "token shards"
    shards = write_token_shards(
        docs_df,
        str(output_dir),
        queries.tokenizer_file(tokenizer_name),
        2,
        shard_tokens=600,
    )

    expected = list(reference_token_layout(rows, tokenizer_name))
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in shards.documents().collect()
    ]
    assert_rows(actual, expected)
    assert shards.manifest.count() == len(list(output_dir.glob("*.wm"))) > 4
    tokens = [token for _, _, ids in expected for token in ids]
    assert_rows(shards.between(10, len(tokens) - 900), list(enumerate(tokens))[10:-900])
    assert_rows(
        shards.count([2, tokens[99], 60_000]),
        [(token, tokens.count(token)) for token in (2, tokens[99], 60_000)],
    )
    eos_positions = [
        (start + i, doc_id, i)
        for doc_id, start, ids in expected
        for i, token in enumerate(ids)
        if token == 2
    ]
    assert_rows(shards.locate(2), eos_positions)


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    args = (
        table(spark, []),
        str(tmp_path),
        queries.tokenizer_file(queries.SHARD_TOKENIZER),
        2,
    )
    assert write_token_shards(*args).documents().collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_query_matches_reference_on_full_corpus(spark, small_shop):
    expected = reference_token_layout(
        sorted(read_stored_rows(small_shop, "documents", "doc_id", "text"))
    )
    checksums = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert_rows(queries.stored_tokens(spark, small_shop), checksums)
