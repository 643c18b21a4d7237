"""Linear-time byte-level BPE using longest-match tokenization with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every pair of adjacent tokens is the BPE encoding
of that pair's bytes (van Antwerpen and Neubeck, 2024). The encoder picks the longest token that is compatible with
the previous one and backtracks when there is none. Dead-end positions are recorded and never retried.
"""

import base64
import gc
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.arrays import lengths_to_offsets
from clickloom.llm.tasks import Columns, add_columns
from clickloom.llm.texts import RaggedArray, text_bytes
from clickloom.llm.word_cache import WordCache
from clickloom.sources import files

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits assigned after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_NEWER_UNICODE_CHARS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_CHUNK_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 1 << 19
# Sentinel id for the empty token that precedes the first token of a piece.
_START = -1


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` by encoding `text` with a tiktoken-format rank file, without special tokens.

    Each match of `pattern` is encoded independently. Matches must not cross the boundaries that `word_cache` splits
    on, which holds for all common patterns. With `round_trip`, the ids are also decoded into binary column `decoded`.

    Null or empty text produces no ids. Texts and matches are never truncated, and merges of equal rank are applied
    left to right. Every input row is returned, so empty input produces empty output. Other columns are preserved
    unless an added column has the same name.
    """
    ranks_broadcast = _broadcast_ranks(documents.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> Columns:
        codec = _get_codec(ranks_broadcast.value, pattern)
        ids = codec.encode(texts)
        return [ids.to_lists(), codec.decode(ids)] if round_trip else [ids.to_lists()]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return add_columns(
        documents,
        text_bytes("text"),
        schema,
        encode,
        _CHUNK_BYTES,
        after_task=_clear_codec_cache,
    )


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, replacing it if it exists.

    A null list decodes to empty bytes, and a null or unknown id decodes to the Unicode replacement character.
    """
    ranks_broadcast = _broadcast_ranks(df.sparkSession, ranks_path)

    def decode(id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(-1)
        lengths = id_lists.value_lengths().fill_null(0)
        return [
            _get_codec(ranks_broadcast.value, SPLIT_PATTERN).decode(
                RaggedArray(ids.to_numpy(), lengths_to_offsets(lengths.to_numpy()))
            )
        ]

    return add_columns(
        df,
        F.col("token_ids").cast("array<int>"),
        "decoded binary",
        decode,
        after_task=_clear_codec_cache,
    )


def _broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(files.read_text(spark, path))


@lru_cache(maxsize=1)
def _get_codec(rank_file: str, pattern: str) -> "Codec":
    """Return the codec, built once per task so that its caches are reused across chunks."""
    entries = (line.split() for line in rank_file.splitlines() if line)
    return Codec(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def _clear_codec_cache() -> None:
    """Free the codec's caches so that they do not hold memory during later jobs on the same worker."""
    _get_codec.cache_clear()
    gc.collect()


class Codec:
    """BPE encoder and decoder that uses merge ranks as token ids. Bytes are represented as Latin-1 strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {
            _START: ""
        }
        self._unknown = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            [
                tokens_by_id.get(rank, "\ufffd".encode())
                for rank in range(self._unknown + 1)
            ]
        )

        # Each match is (token id, length, match for the longest token that is a proper prefix of this one).
        self._matcher = ahocorasick.Automaton()
        for token in sorted(self._ranks, key=len):
            prefixes = (
                self._matcher.get(token[:end], None)
                for end in range(len(token) - 1, 0, -1)
            )
            self._matcher.add_word(
                token,
                (self._ranks[token], len(token), next(filter(None, prefixes), None)),
            )
        self._matcher.make_automaton()
        self._pattern = regex.compile(pattern)
        self._compatible: dict[int, bool] = {}
        self._words = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text into token ids."""
        return self._words.encode(texts)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each sequence of token ids into bytes."""
        in_range = (ids.values >= 0) & (ids.values < self._unknown)
        token_bytes = RaggedArray.of_bytes(
            self._bytes.take(np.where(in_range, ids.values, self._unknown))
        )
        return RaggedArray(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()

    def _encode_word(self, word: str) -> bytes:
        ids = array("i")
        for match in self._split(word):
            piece = match.encode().decode("latin-1")
            ids.extend(
                [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
            )
        return ids.tobytes()

    def _split(self, word: str) -> list[str]:
        if word.isascii() or not _NEWER_UNICODE_CHARS.search(word):
            return self._pattern.findall(word)
        return [
            word[slice(*match.span())]
            for match in self._pattern.finditer(
                _NEWER_UNICODE_CHARS.sub("\ufffd", word)
            )
        ]

    def _backtrack(self, piece: str) -> list[int]:
        longest_matches = [None] * (len(piece) + 1)
        for last_index, match in self._matcher.iter(piece):
            longest_matches[last_index + 1 - match[1]] = match
        dead_end, stack, position, match = (
            bytearray(len(piece) + 1),
            [],
            0,
            longest_matches[0],
        )
        while position < len(piece):
            if match is None:
                dead_end[position] = True
                _, length, match = stack.pop()
                position -= length
            elif dead_end[position + match[1]] or not self._may_follow(
                stack[-1][0] if stack else _START, match[0]
            ):
                match = match[2]
            else:
                stack.append(match)
                position += match[1]
                match = longest_matches[position]
        return [match[0] for match in stack]

    def _may_follow(self, left: int, right: int) -> bool:
        pair_key = left * self._unknown + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[pair_key] = self._stay_apart(
                self._tokens[left], self._tokens[right]
            )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether merging the bytes of two tokens, lowest rank first, produces the same two tokens."""
        parts = list(left + right)
        get_rank = self._ranks.get
        no_merge_rank = self._unknown
        ranks = [
            get_rank(first + second, no_merge_rank)
            for first, second in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], no_merge_rank)
            if index:
                ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], no_merge_rank
                )
        return parts == ([left, right] if left else [right])
