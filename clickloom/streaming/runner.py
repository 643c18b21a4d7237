"""Read a directory as a stream and write streams with exactly-once semantics.

A job stores its checkpoint and tables under one `output` directory, since neither is valid without the other. No
job sets a watermark, because events can arrive days late and must still be counted. State is therefore unbounded
and stored in RocksDB or in the output tables, and results are updated when a late event changes them.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.plans.scratch import materialize, short_lived_scratch
from clickloom.plans.settings import configured, is_local, use_default_settings
from clickloom.sources import files
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import empty_table, require_disjoint_paths

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSource:
    """A Parquet streaming source and its ingestion settings.

    Without `interval`, a job processes the available files and stops, which suits scheduled runs. With a trigger
    interval such as "30 seconds", it keeps running. `files_per_batch` limits the size of a micro-batch.

    `state_partitions` cannot change after a job's first run, so size it for the expected state growth. It defaults
    to `spark.sql.shuffle.partitions`, or to the core count in a local session where that setting is unset.
    """

    source: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a streaming DataFrame with the given schema."""
        path = self.source
        if files.is_file(spark, path):
            # The file source requires a directory or a glob, so build a glob that matches only this file.
            path = re.sub(r"(.)\Z", r"[\1]", path)
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def run(self, spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
        """Start a streaming query, or resume it from its checkpoint under `output`, and await termination."""
        require_disjoint_paths(spark, [self.source], [output])
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        local_defaults = (
            {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
            if is_local(spark)
            else {}
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with configured(spark, overrides), use_default_settings(
            spark, _ROCKSDB_SETTINGS | local_defaults
        ):
            query = (
                writer.option("checkpointLocation", f"{output}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(
        self,
        stream: DataFrame,
        output: str,
        table_name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append a stream to the Parquet table `<output>/<table_name>` via Spark's file sink, and return the table."""
        spark = stream.sparkSession
        path = f"{output}/{table_name}"
        self.run(
            spark,
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by),
            output,
        )
        return read_appended(spark, path, stream.schema)

    def append_new(self, stream: DataFrame, output: str, table_name: str) -> DataFrame:
        """Like `append`, but for a stream deduplicated with `first_seen`, which the file sink does not support."""
        spark = stream.sparkSession
        path = f"{output}/{table_name}"
        writer = stream.writeStream.outputMode("update")
        self.run(
            spark,
            writer.foreachBatch(
                lambda batch_df, batch_id: append_batch(batch_df, path, batch_id)
            ),
            output,
        )
        return read_appended(spark, path, stream.schema)

    def apply_batches(
        self,
        stream: DataFrame,
        output: str,
        table: KeyedTable,
        process_batch: Callable[[DataFrame, int], None],
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Call `process_batch(df, batch_id)` on each micro-batch and return the final table.

        Each batch is first transformed by `condense` and materialized. `process_batch` must end by writing to `table`
        with the batch id as its position. A batch replayed after a restart is skipped if that write was committed.
        """
        spark = stream.sparkSession

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(spark):
                # Evaluate the batch exactly once to commit its state. Read it back in the caller's session,
                # because adaptive query execution is disabled in a stateful stream's own session.
                materialized_df = materialize(condense(batch_df), reader=spark)
                if batch_id > table.position:
                    process_batch(materialized_df, batch_id)

        self.run(
            spark,
            stream.writeStream.outputMode("update").foreachBatch(process_batch_once),
            output,
        )
        return table.read()


def first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the micro-batch where it first appears.

    `dropDuplicates` shuffles every duplicate of a hot key to one task, whereas an aggregation combines them map-side.
    A row is new if all its occurrences have the same batch timestamp, which Spark preserves on replay.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def get_affected_dates(
    df: DataFrame, start_col: str, end_col: str, minutes_before: int, minutes_after: int
) -> set[date]:
    """Return the dates covered by each row's padded time range. Dates in the gaps between ranges are excluded."""
    first_date_expr = (
        f"CAST({start_col} - INTERVAL {minutes_before} MINUTES AS DATE) AS first"
    )
    last_date_expr = (
        f"CAST({end_col} + INTERVAL {minutes_after} MINUTES AS DATE) AS last"
    )
    dates_df = (
        df.selectExpr(first_date_expr, last_date_expr)
        .distinct()
        .selectExpr("explode(sequence(first, last)) AS day")
    )
    return {
        row.day for row in dates_df.filter("year(day) BETWEEN 1 AND 9999").collect()
    }


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table. Each batch overwrites its own partition, so replays are idempotent."""
    batch_df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stream's append-only output table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
