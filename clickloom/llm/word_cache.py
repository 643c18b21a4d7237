"""Cache token ids per word to avoid tokenizing repeated words.

Byte-level pre-tokenizers all split at certain boundaries, such as the space before a word. A text's token ids are
therefore the concatenated ids of the words between those boundaries, and most words are cache hits.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.texts import RaggedArray

# Above this memory limit, evict the newer half of the cache: words that first appear late tend to be rarer.
_CACHE_BYTES = 128 << 20
_ENTRY_BYTES = 130
_MAX_CACHED_WORD_BYTES = 64


class WordCache:
    """A caching text encoder. `encode_words` must return each word's token ids as packed little-endian int32."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each UTF-8 encoded text. Invalid bytes are decoded as the replacement character."""
        text_bytes = RaggedArray.of_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes)
        words = pc.dictionary_encode(
            RaggedArray(text_bytes.values, boundaries).to_binary()
        )
        encoded = RaggedArray.of_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return RaggedArray(
            encoded.values.view("<i4"),
            encoded.offsets[np.searchsorted(boundaries, text_bytes.offsets)] // 4,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        miss_indices = [index for index, cached in enumerate(ids) if cached is None]
        if len(self._known) * _ENTRY_BYTES > _CACHE_BYTES:
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        encoded_misses = self._encode_words(
            [words[index].decode(errors="replace") for index in miss_indices]
        )
        for index, encoded in zip(miss_indices, encoded_misses, strict=True):
            ids[index] = encoded
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[index]] = encoded
        return pa.array(ids, pa.large_binary())


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of split points that no pre-token can span.

    There are three kinds of split point: before a space that is guaranteed not to follow whitespace, between an ASCII
    letter and a comma or full stop, and after a single line feed between two visible ASCII characters.
    """
    data = texts.values

    def peek(positions: np.ndarray, offset: int) -> np.ndarray:
        return data.take(positions + offset, mode="clip")

    spaces = np.flatnonzero(data == ord(" "))
    newlines = np.flatnonzero(data == ord("\n"))
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    # Every non-ASCII whitespace character has one of these values as its second-to-last UTF-8 byte.
    may_follow_unicode_space = (peek(spaces, -1) >= 0x80) & np.isin(
        peek(spaces, -2), [0x80, 0x81, 0x9A, 0xC2]
    )
    previous_lower = peek(punctuation, -1) | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(peek(spaces, -1) > ord(" ")) & ~may_follow_unicode_space]] = (
        True
    )
    is_boundary[
        punctuation[(previous_lower >= ord("a")) & (previous_lower <= ord("z"))]
    ] = True
    is_boundary[
        newlines[
            np.minimum(
                peek(newlines, -1).view(np.int8), peek(newlines, 1).view(np.int8)
            )
            > ord(" ")
        ]
        + 1
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
