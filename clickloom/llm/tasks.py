"""Helpers for running Arrow and NumPy code in Spark tasks with bounded memory, and materializing the results."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from contextvars import Context
from functools import cache, wraps
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.arrays import slices_by_size
from clickloom.plans.scratch import scratch_path, short_lived_scratch
from clickloom.plans.settings import use_default_settings
from clickloom.sources import files

Columns = Sequence[pa.Array | np.ndarray | list]

# Text is processed in chunks of this size, so that the arrays derived from it fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 16
_OUTPUT_BATCH_ROWS = 10_000
# Rows can hold megabytes, so the Parquet writer has to check its buffers from the first row on.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_to_scratch(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to shared scratch space as Parquet, clean up its shuffle files, and return a scan of the output."""
    spark = df.sparkSession
    path = path or scratch_path(spark)
    with use_default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stores_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession)
        with short_lived_scratch(df.sparkSession):
            return materialize_to_scratch(step(df, *args, **kwargs), path)

    return wrapper


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about `chunk_bytes` of text each. A longer text gets its own slice."""
    return slices_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can use to convert columns into a record batch with the given schema."""
    _ship_library(spark.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def add_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    chunk_bytes: int = CHUNK_BYTES,
    after_task: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Add the columns that `compute` derives from `input_col` to `df`, replacing any with the same name.

    Only `input_col` is sent to the Python workers. If it is binary, it must not be null and is processed in chunks.
    `after_task` releases any state that `compute` keeps between chunks.
    """
    build_batch = make_batch_builder(df.sparkSession, schema)
    added_schema = StructType.fromDDL(schema)

    @F.arrow_udf(added_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in (
                chunk_slices(values, chunk_bytes)
                if pa.types.is_binary(values.type)
                else [slice(None)]
            ):
                yield build_batch(compute(values[chunk])).to_struct_array()
        after_task()
        _release_free_memory()

    temp_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic, or the optimizer would evaluate it a second time for a filter on its result.
    computed_df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_col))
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in added_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns instead of record batches."""
    build_batch = make_batch_builder(df.sparkSession, schema)

    @wraps(func)
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        _release_free_memory()

    return df.mapInArrow(map_partition, schema)


def _release_free_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers, which would otherwise stay at their peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
) -> DataFrame:
    """Flat-map each group with `func(key, rows)`, where `rows` omits the key columns. The caller must bound group size.

    Unlike `applyInArrow`, this sends many groups to Python in one batch, which matters when most have two rows.
    """
    num_keys = len(keys)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        output_rows: list[tuple] = []
        rows_since_flush = 0
        for key, group in groupby(iter_rows(batches), lambda row: row[:num_keys]):
            group_rows = [row[num_keys:] for row in group]
            output_rows.extend(func(key, group_rows))
            rows_since_flush += len(group_rows)
            if output_rows and rows_since_flush >= _OUTPUT_BATCH_ROWS:
                yield list(map(list, zip(*output_rows)))
                output_rows, rows_since_flush = [], 0
        if output_rows:
            yield list(map(list, zip(*output_rows)))

    keys_first_df = df.select(
        *keys, *(column for column in df.columns if column not in keys)
    )
    return map_batches(
        keys_first_df.repartition(*keys).sortWithinPartitions(*keys),
        schema,
        process_groups,
    )


@cache
def _ship_library(context: SparkContext) -> None:
    """Make the library importable by the Python workers, whether or not it is installed on their machines."""
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(resources.files(package), package):
            zip_file.writestr(name, source)
    # Use a fresh context, because the archive has to outlive any enclosing `short_lived_scratch` block.
    directory = Context().run(scratch_path, SparkSession.active(), "library")
    path = f"{directory}/{directory.rpartition('/')[2]}.zip"
    fs, hadoop_path = files.resolve_path(context, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(archive.getvalue())
    context.addPyFile(fs.makeQualified(hadoop_path).toString())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
