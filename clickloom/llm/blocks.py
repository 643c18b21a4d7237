"""Corpus-wide aggregation by key, with the results joined back to each block that contains the key.

This is `groupBy(key).agg(...)` joined back to its input, for keys as numerous as words. One Spark row per key would
shuffle many times the corpus size, so each block sends its distinct keys once, in compressed packets, and receives
the aggregates by position. Nothing is broadcast or collected, and a hot key that occurs in every text costs only one
record per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import distinct, pack, run_bounds, stable_argsort, unpack
from clickloom.llm.tasks import (
    Columns,
    make_batch_builder,
    map_batches,
    chunk_slices,
    materialize_to_scratch,
    iter_rows,
)

Arrays = Sequence[np.ndarray]

BLOCK_BYTES = 6 << 20
# Maximum packets per sender. With more destinations, a multi-stage shuffle keeps packets from becoming tiny.
FAN_OUT = 512
_PACKET_SCHEMA = "address bigint, parcel binary"


class BlockStore:
    """Rows with a binary column `text`, stored in blocks of bounded size.

    The blocks are written to shared storage, so a retried task sees the same rows in the same order.
    """

    def __init__(
        self,
        df: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda chunk: chunk,
        fan_out: int = FAN_OUT,
    ):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = (
                preprocess(batch[part])
                for batch in batches
                for part in chunk_slices(batch["text"], block_bytes // 8)
            )
            for block in _batch_by_size(
                chunks, lambda chunk: chunk.nbytes, block_bytes
            ):
                yield [sum(chunk.nbytes for chunk in block)], [_serialize_block(block)]

        blocks = map_batches(df, "bytes bigint, content binary", build_blocks)
        stored = materialize_to_scratch(
            blocks.selectExpr(
                "*",
                "spark_partition_id() AS task",
                "monotonically_increasing_id() AS serial",
            )
        )
        index_in_task = "(serial - shiftleft(CAST(task AS bigint), 33))"
        stats = stored.selectExpr(
            "max(task) + 1", f"max({index_in_task}) + 1", "sum(bytes)"
        ).first()
        num_tasks, max_blocks_per_task, self.bytes = (value or 0 for value in stats)
        self._blocks = stored.selectExpr(
            f"{index_in_task} * {num_tasks} + task AS address", "content"
        )
        self._addresses = num_tasks * max_blocks_per_task
        self._fan_out = fan_out
        self._records_at_once = block_bytes // 8

    def pool(
        self,
        extract_keys: Callable[[pa.Table], Arrays],
        combine: Callable[..., Arrays],
        keys_per_byte: float,
        compute_counters: Callable[..., Sequence[int]] = lambda *aggregates: (),
    ) -> DataFrame:
        """Aggregate values by key over all blocks, and materialize the results for `map`.

        `extract_keys(block)` returns distinct 64-bit hashes followed by integer value columns.
        `combine(keys, *columns)` receives all records of one shard, with `keys` as a `UniqueValues`, and returns
        integer columns with one entry per key. `compute_counters` maps those columns to counters that `totals` sums.
        `keys_per_byte` is an estimate used to size the shards.
        """
        num_shards = max(
            1, math.ceil(self.bytes * keys_per_byte / self._records_at_once)
        )
        request_span = self._span(num_shards)
        response_span = self._span(self._addresses)
        response_schema = f"{_PACKET_SCHEMA}, tally array<bigint>"
        build_batch = make_batch_builder(self._blocks.sparkSession, response_schema)

        def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for sender, content in iter_rows(
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                keys, *columns = extract_keys(_deserialize_block(content))
                shard_ids = ((keys >> 32) * num_shards) >> 32
                yield _pack_by_destination(
                    [
                        shard_ids,
                        np.full(len(keys), sender),
                        np.arange(len(keys)),
                        keys,
                        *columns,
                    ],
                    request_span,
                )

        def aggregate_shard(received: pa.Table) -> pa.Table:
            _, senders, positions, hashes, *columns = _unpack_packets(
                received["parcel"].to_pylist()
            )
            keys = distinct(hashes.view(np.uint64))
            aggregates = combine(keys, *columns)
            addresses, packets = _pack_by_destination(
                [senders, positions, *(agg[keys.inverse] for agg in aggregates)],
                response_span,
            )
            counters = [list(compute_counters(*aggregates))] + [None] * (
                len(packets) - 1
            )
            return pa.table(build_batch([addresses, packets, counters]))

        requests = self._relayed(
            map_batches(self._blocks, _PACKET_SCHEMA, partition_keys), request_span
        )
        return materialize_to_scratch(
            requests.groupBy("address").applyInArrow(aggregate_shard, response_schema)
        )

    def map(
        self,
        schema: str,
        func: Callable[[pa.Table, list[Arrays]], Columns],
        *agg_dfs: DataFrame,
    ) -> DataFrame:
        """Apply `func(block, aggregates)` to every block and return the resulting rows.

        `aggregates` has one entry per `pool` result in `agg_dfs`: its columns, with values in the order in which the
        block emitted its keys. The entry has no columns if the block emitted no keys.
        """
        build_batch = make_batch_builder(self._blocks.sparkSession, schema)
        num_aggs = len(agg_dfs)

        def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
            aggregates = []
            for agg_id in range(num_aggs):
                columns = _unpack_packets(
                    received["parcel"]
                    .filter(received["topic"].to_numpy() == agg_id)
                    .to_pylist()
                )
                order = stable_argsort(columns[1]) if columns else None
                aggregates.append([column[order] for column in columns[2:]])
            return pa.table(
                build_batch(
                    func(_deserialize_block(block["content"][0].as_py()), aggregates)
                )
            )

        response_span = self._span(self._addresses)
        responses = (
            self._relayed(agg_df.drop("tally"), response_span).withColumn(
                "topic", F.lit(agg_id)
            )
            for agg_id, agg_df in enumerate(agg_dfs)
        )
        responses_by_block = reduce(DataFrame.union, responses).groupBy("address")
        return (
            self._blocks.groupBy("address")
            .cogroup(responses_by_block)
            .applyInArrow(process_block, schema)
        )

    def _span(self, num_destinations: int) -> int:
        """Return how many adjacent destinations must initially share a packet to stay within the fan-out limit."""
        span = 1
        while span * self._fan_out < num_destinations:
            span *= self._fan_out
        return span

    def _relayed(self, packets: DataFrame, span: int) -> DataFrame:
        """Merge and split shared packets, one shuffle at a time, until each has a single destination."""
        if span == 1:
            return packets
        next_span = span // self._fan_out
        limit = self._records_at_once

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, group in groupby(iter_rows(batches), itemgetter(0, 1)):
                for unpacked in _batch_by_size(
                    (unpack(row[2]) for row in group),
                    lambda columns: len(columns[0]),
                    limit,
                ):
                    yield _pack_by_destination(
                        [np.concatenate(column) for column in zip(*unpacked)], next_span
                    )

        salted = packets.selectExpr(
            "address", f"pmod(xxhash64(parcel), {span}) AS lane", "parcel"
        )
        # Sort on all columns so that a retried task produces identical packets.
        shuffled = salted.repartition("address", "lane").sortWithinPartitions(
            "address", "lane", "parcel"
        )
        return self._relayed(map_batches(shuffled, _PACKET_SCHEMA, repack), next_span)


def totals(agg_df: DataFrame, num_counters: int) -> list[int]:
    """Sum each of the first `num_counters` counters recorded by `BlockStore.pool` across all shards."""
    return list(
        agg_df.selectExpr(
            *(f"coalesce(sum(tally[{index}]), 0)" for index in range(num_counters))
        ).first()
    )


def _batch_by_size(
    items: Iterable, get_size: Callable[..., int], limit: int
) -> Iterator[list]:
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _serialize_block(block: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block[0].schema, options=options) as writer:
        for batch in block:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(content: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _pack_by_destination(records: Arrays, span: int) -> tuple[np.ndarray, list[bytes]]:
    """Pack records by destination (the first column), with `span` adjacent destinations per packet."""
    addresses = records[0].astype(np.int64) // span
    order = stable_argsort(addresses)
    starts, ends = run_bounds(addresses[order])
    packets = [
        pack(*(column[order[start:end]] for column in records))
        for start, end in zip(starts, ends)
    ]
    return addresses[order[starts]], packets


def _unpack_packets(packets: Iterable[bytes]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*map(unpack, packets))]
