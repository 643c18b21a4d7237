"""Store a tokenized corpus as shard files, each containing one compressed wavelet matrix.

A corpus directory contains the `shard-*.wm` files and a Parquet table, `manifest`, which is written last and records
the shard order. Each shard file consists of a header and one zstandard frame, all little-endian:

    header      8 bytes "WAVELET1", then int64 counts of documents, distinct tokens and bit planes
    documents   int64 ids, int64 lengths in tokens, and uint8 null flags for the ids
    alphabet    int32 token ids, ordered by code
    planes      the bits of each plane, packed into uint64 words

Tasks access the directory through Arrow file systems: a shared mount, HDFS, S3 or GCS.
"""

import json
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm.arrays import lengths_to_offsets, slices_by_size
from clickloom.llm.bits import BitVector
from clickloom.llm.tasks import (
    Columns,
    map_batches,
    chunk_slices,
    materialize_to_scratch,
    iter_rows,
)
from clickloom.llm.texts import RaggedArray, text_bytes
from clickloom.llm.wavelet import WaveletMatrix
from clickloom.llm.word_cache import WordCache
from clickloom.operators.ordered import with_running_total
from clickloom.plans.scratch import short_lived_scratch
from clickloom.sources import files

SHARD_TOKENS = 1 << 21
_HEADER = struct.Struct("<8sqqq")
_MAGIC = b"WAVELET1"
_SLAB_BYTES = 4 << 20
_WORDS_PER_BATCH = 256
_SHARDS_PER_TASK = 32


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize `(doc_id, text)` rows using a `tokenizers` definition file and write shards sorted by `doc_id`.

    The tokenizer adds no special tokens and treats special token strings in the input as ordinary text.
    `end_token_id` is appended to each document. A shard contains whole documents, up to `shard_tokens` tokens unless
    a single document exceeds that limit. The output directory must be new or empty. Task retries are idempotent:
    a retried task overwrites its own shards with identical ones.

    Null or empty text is encoded as just `end_token_id`. Null ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    if files.holds(spark, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = files.qualify_path(spark, output_dir)
    definition = spark.sparkContext.broadcast(files.read_text(spark, tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = _get_encoder(definition.value)
        partition_id = TaskContext.get().partitionId()
        encoded = (
            pa.table(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": _append_end_token(
                        encode(chunk["text"]), end_token_id
                    ).to_lists(),
                }
            )
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in chunk_slices(batch["text"], _SLAB_BYTES)
            )
        )
        for shard_index, table in enumerate(_split_into_shards(encoded, shard_tokens)):
            file_name = f"shard-{partition_id:08}-{shard_index:06}.wm"
            shard = Shard.of(table["doc_id"], table["ids"])
            _write_atomically(f"{output_uri}/{file_name}", shard.to_bytes())
            yield [file_name], [len(table)], [len(shard.tokens)]

    input_df = documents.select(
        F.col("doc_id").cast("bigint"), text_bytes("text").alias("text")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with short_lived_scratch(spark):
        shards_df = materialize_to_scratch(
            map_batches(
                sorted_df,
                "file string, n_documents bigint, n_tokens bigint",
                write_partition,
            )
        )
        manifest_df = with_running_total(shards_df, [], ["file"], "n_tokens", "end")
        manifest_df.withColumn("start", F.expr("end - n_tokens")).write.parquet(
            f"{output_dir}/manifest"
        )
    return TokenShards(spark, output_dir)


class TokenShards:
    """Reads and searches a directory of shards. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, shard_dir: str):
        self.manifest = spark.read.parquet(f"{shard_dir}/manifest")
        self._location = files.qualify_path(spark, shard_dir)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `ids` (packed little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> Columns:
            ids = RaggedArray(shard.tokens.expanded(), shard.offsets)
            return (
                shard.doc_ids,
                shard_start + ids.offsets[:-1],
                ids.lengths,
                ids.to_binary(),
            )

        return self._from_shards(
            self.manifest,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
            decode_documents,
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return `(position, token_id)` for the range `[start, end)`, reading only the shards that overlap it."""

        def read_range(shard: Shard, shard_start: int) -> Columns:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            )
            return shard_start + positions, shard.tokens.access(positions)

        overlapping_df = self.manifest.filter(
            (F.col("start") < end) & (F.col("end") > start)
        )
        return self._from_shards(
            overlapping_df, "position bigint, token_id int", read_range
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `(token_id, occurrences)` for the given tokens, using only rank queries."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> Columns:
            return distinct_ids, [
                shard.tokens.count(token_id) for token_id in distinct_ids
            ]

        counts_df = self._from_shards(
            self.manifest, "token_id int, occurrences bigint", count_tokens
        )
        return counts_df.groupBy("token_id").agg(
            F.expr("sum(occurrences) AS occurrences")
        )

    def locate(self, token_id: int) -> DataFrame:
        """Return the `position`, `doc_id` and within-document `offset` of every occurrence of a token."""

        def find_occurrences(shard: Shard, shard_start: int) -> Columns:
            positions = shard.tokens.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return (
                shard_start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            )

        return self._from_shards(
            self.manifest,
            "position bigint, doc_id bigint, offset bigint",
            find_occurrences,
        )

    def _from_shards(
        self,
        manifest_df: DataFrame,
        schema: str,
        process_shard: Callable[["Shard", int], Columns],
    ) -> DataFrame:
        base_uri = self._location

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for file_name, shard_start in iter_rows(batches):
                fs, path = _resolve_file_system(f"{base_uri}/{file_name}")
                with fs.open_input_stream(path) as stream:
                    yield process_shard(Shard.from_bytes(stream.read()), shard_start)

        # Manifest rows are tiny but each represents a whole shard, so Spark cannot infer a suitable partition count.
        num_partitions = max(
            manifest_df.sparkSession.sparkContext.defaultParallelism,
            manifest_df.count() // _SHARDS_PER_TASK,
        )
        return map_batches(
            manifest_df.select("file", "start").repartition(num_partitions),
            schema,
            process_partition,
        )


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Document `i` spans the token range `[offsets[i], offsets[i + 1])`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, doc_ids: pa.ChunkedArray, token_ids: pa.ChunkedArray) -> Self:
        token_lists = token_ids.combine_chunks()
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        return cls(
            doc_ids.combine_chunks(),
            offsets,
            WaveletMatrix.of(token_lists.flatten().to_numpy()),
        )

    def to_bytes(self) -> bytes:
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.offsets).astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.tokens.alphabet.astype("<i4"),
            *(plane.words for plane in self.tokens.planes),
        )
        header = _HEADER.pack(
            _MAGIC,
            len(self.doc_ids),
            len(self.tokens.alphabet),
            len(self.tokens.planes),
        )
        return header + zstandard.ZstdCompressor(1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        if not content.startswith(_MAGIC):
            raise ValueError("Not a token shard")
        _, num_docs, num_symbols, num_planes = _HEADER.unpack_from(content)
        reader = pa.BufferReader(zstandard.decompress(content[_HEADER.size :]))

        def read_section(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(reader.read(count * np.dtype(dtype).itemsize), dtype)

        doc_ids = read_section("<i8", num_docs)
        offsets = lengths_to_offsets(read_section("<i8", num_docs))
        null_mask = read_section("?", num_docs)
        alphabet = read_section("<i4", num_symbols)
        num_tokens = int(offsets[-1])
        planes = [
            BitVector(read_section("<u8", num_tokens // 64 + 1), num_tokens)
            for _ in range(num_planes)
        ]
        return cls(
            pa.array(doc_ids, mask=null_mask), offsets, WaveletMatrix(alphabet, planes)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that encodes texts as token ids, cached per worker process."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(inputs: Iterable, is_pretokenized: bool) -> Iterator[list[int]]:
        # Encode one input per call so the library uses only the single core allocated to the task.
        return (
            tokenizer.encode_batch_fast(
                [item], is_pretokenized, add_special_tokens=False
            )[0].ids
            for item in inputs
        )

    def encode_texts(texts: pa.Array) -> RaggedArray:
        ids = list(
            tokenize(
                (text.decode(errors="replace") for text in texts.to_pylist()), False
            )
        )
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.array(list(map(len, ids)))),
        )

    if not _is_plain_byte_level(json.loads(definition)):
        return encode_texts
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> list[bytes]:
        word_batches = (
            words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        ids = np.fromiter(chain.from_iterable(tokenize(word_batches, True)), "<i4")
        word_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            RaggedArray.of_bytes(pa.array(words, pa.string())).offsets,
        )
        return (
            RaggedArray(ids, word_offsets)
            .to_binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    return WordCache(encode_words).encode


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer preserves the input bytes exactly and uses the standard byte-level split pattern."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _append_end_token(ids: RaggedArray, end_token_id: int) -> RaggedArray:
    return RaggedArray(
        np.insert(ids.values, ids.offsets[1:], end_token_id),
        ids.offsets + np.arange(len(ids.offsets)),
    )


def _split_into_shards(
    tables: Iterable[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    pending = []
    for table in tables:
        combined = pa.concat_tables([*pending, table])
        lengths = np.concatenate(
            [chunk.value_lengths().to_numpy() for chunk in combined["ids"].chunks]
        )
        *full_shards, remainder = (
            combined[row_slice] for row_slice in slices_by_size(lengths, shard_tokens)
        )
        yield from full_shards
        pending = [remainder]
    yield from pending


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_atomically(uri: str, content: bytes) -> None:
    """Write to a unique temporary file and then rename it, so a failed task never leaves a partial shard."""
    fs, path = _resolve_file_system(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
