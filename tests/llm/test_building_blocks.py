from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.arrays import (
    distinct,
    component_labels,
    overlapping_chunks,
    pack,
    stable_argsort,
    unpack,
)
from clickloom.llm.bits import BitVector
from clickloom.llm.blocks import BlockStore
from clickloom.llm.findings import keyed_texts
from clickloom.llm.texts import word_hashes
from tests.llm.corpus import reference_components, split_words, random_text, table

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=3))
def test_pack_unpack_round_trip(columns):
    columns += [sorted(column) for column in columns]
    assert [
        column.tolist()
        for column in unpack(pack(*(np.array(values, np.int64) for values in columns)))
    ] == columns


@no_deadline
@given(
    st.lists(
        st.one_of(
            st.integers(0, 9),
            st.integers(2**64 - 9, 2**64 - 1),
            st.integers(0, 2**64 - 1),
        )
    )
)
def test_sorting_is_stable_for_keys_that_differ_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    for actual, expected in zip(
        distinct(keys), np.unique(keys, return_index=True, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@no_deadline
@given(st.integers(0, 60), st.integers(1, 9), st.integers(0, 5))
def test_each_window_is_in_exactly_one_chunk(length, step, overlap):
    _, starts, sizes = overlapping_chunks(np.array([length]), step, overlap)
    window_starts = [
        offset
        for start, size in zip(starts, sizes)
        for offset in range(start, start + size - overlap)
    ]
    assert window_starts == list(range(length - overlap))


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_component_label_is_minimum_node_id(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert component_labels(20, left, right).tolist() == [
        row[1] for row in reference_components(range(20), edges)
    ]


@no_deadline
@given(st.lists(st.text("aAbé \n\x00", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    hashes = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_rank_and_select(size):
    bits = np.random.default_rng(size).random(size) < 0.3
    vector = BitVector.of(bits)
    assert (
        vector.get(np.arange(size)).tolist()
        == vector.unpacked().tolist()
        == bits.tolist()
    )
    assert vector.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (False, True):
        positions = np.flatnonzero(bits == bit)
        assert (
            vector.select(bit, np.arange(len(positions))).tolist() == positions.tolist()
        )


@pytest.mark.parametrize("fan_out", [512, 3])
def test_blocks_receive_global_counts_with_single_and_multi_stage_shuffle(
    spark, fan_out
):
    rows = [(doc_id, random_text(doc_id, 30, "ab")) for doc_id in range(60)]
    blocks = BlockStore(
        keyed_texts(table(spark, rows)), block_bytes=1000, fan_out=fan_out
    )

    def count_block_words(block):
        return np.unique(word_hashes(block["text"]).values, return_counts=True)

    def sum_counts_per_document(block, responses):
        words = word_hashes(block["text"])
        counts = responses[0][0][distinct(words.values).inverse]
        return block["doc_id"].combine_chunks(), np.add.reduceat(
            counts, words.offsets[:-1]
        )

    global_counts = blocks.pool(
        count_block_words,
        lambda keys, counts: [np.bincount(keys.inverse, counts).astype(np.int64)],
        0.1,
    )
    counts = Counter(word for _, text in rows for word in text.split())
    expected = {
        doc_id: sum(counts[word] for word in text.split()) for doc_id, text in rows
    }
    assert (
        dict(
            blocks.map(
                "doc_id bigint, total bigint", sum_counts_per_document, global_counts
            ).collect()
        )
        == expected
    )
