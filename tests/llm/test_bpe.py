import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.bpe import SPLIT_PATTERN, Codec, decode_ids, encode_texts
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_AND_SYMBOLS,
    random_text,
    read_stored_rows,
    table,
)


@pytest.fixture(scope="module")
def ranks_path():
    return queries.tokenizer_file(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def ranks(ranks_path):
    lines = map(str.split, Path(ranks_path).read_text().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def by_merging(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.one_of(st.text(), st.text(WHITESPACE_AND_SYMBOLS))))
def test_backtracking_encoder_matches_tiktoken(codec, by_merging, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(by_merging, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(codec, by_merging):
    code_points = [
        code_point for code_point in range(0x33500) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    actual = codec.encode(pa.array(texts)).to_lists().to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != by_merging(text)] == []


@pytest.mark.parametrize("seed", range(10))
def test_vocabularies_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(30)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, len(tokens))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    assert Codec(ranks).encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_edge_case_texts_round_trip(spark, ranks_path, by_merging):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_001,
        random_text(1, 3000).replace(" ", ""),
        random_text(2, 50_000),
    ]
    documents = table(
        spark, [(None, text) for text in texts], clashing=["token_ids", "computed"]
    )
    decoded = decode_ids(encode_texts(documents, ranks_path), ranks_path)
    expected = [
        (by_merging(text or ""), (text or "").encode(), "extra") for text in texts
    ]
    assert_rows(
        [
            (row.token_ids, bytes(row.decoded), row.computed)
            for row in decoded.collect()
        ],
        expected,
    )


def test_decoding_null_and_unknown_ids(spark, ranks_path, ranks):
    df = table(
        spark,
        [(None,), ([],), ([ranks[b"a"], None, -4, 10**6],)],
        "token_ids array<int>",
    )
    assert [row.decoded.decode() for row in decode_ids(df, ranks_path).collect()] == [
        "",
        "",
        "a" + "\ufffd" * 3,
    ]


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert encode_texts(table(spark, []), ranks_path).collect() == []


def test_token_round_trip_query_covers_full_corpus(spark, small_shop, by_merging):
    expected = []
    for doc_id, text in read_stored_rows(small_shop, "documents", "doc_id", "text"):
        ids = by_merging(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, small_shop), expected)
