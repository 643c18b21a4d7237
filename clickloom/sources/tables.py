"""Read and replace tables identified by catalog name (`shop.events`) or Parquet path (anything with a slash)."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.schemas import require_schema, widen_to
from clickloom.sources import files

_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,.spark-staging-*,part-[0-9]*,.*.crc}"
# Below this average row count per file, a shuffle is worthwhile to avoid small files.
_MIN_ROWS_PER_FILE = 10_000


def is_path(table: str) -> bool:
    """Return whether `table` is a Parquet path rather than a catalog name."""
    return "/" in table or table.endswith(".parquet")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists with the given catalog name or path."""
    return (
        files.exists(spark, table)
        if is_path(table)
        else spark.catalog.tableExists(table)
    )


def read_table(
    spark: SparkSession, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. If `schema` is given, validate column names and types and select only those columns."""
    df = spark.read.parquet(table) if is_path(table) else spark.table(table)
    return df if schema is None else require_schema(df, schema, table)


def read_columns(
    spark: SparkSession, table: str, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from a table, widened to their types in `schema`. Other missing or extra columns are ignored."""
    return widen_to(
        read_table(spark, table), StructType([schema[name] for name in columns]), table
    )


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    pre_partitioned: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Replace the table's contents with `df` and return the stored table.

    Data is written to a sibling staging directory, and readers see the old table until two renames publish it.
    A failed write leaves the table unchanged. The previous data is archived rather than deleted; see `set_aside`.
    If `df` is already partitioned for the write, set `pre_partitioned` to skip the shuffle.
    """
    spark = df.sparkSession
    table_path = (
        files.qualify_path(spark, table) if is_path(table) else _location(spark, table)
    )
    _require_safe_to_overwrite(spark, table_path)
    staging_path = _hidden_sibling_path(table_path, "draft")
    writer = (df if pre_partitioned else repartition_for_write(df, partition_by)).write
    writer.partitionBy(*partition_by).parquet(staging_path, compression=compression)
    set_aside(spark, table_path)
    if not is_path(table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    files.move(spark, staging_path, table_path)
    spark.catalog.refreshByPath(table_path)
    stored = spark.read.schema(df.schema).parquet(table_path)
    if not is_path(table):
        stored = _register_table(spark, table, table_path, stored.schema, partition_by)
    return stored.select(*df.columns) if partition_by else stored


def set_aside(spark: SparkSession, path: str, partition: str = "") -> None:
    """Archive a table directory, or one partition, to `_<name>.replaced-<time>` for retention policies to expire."""
    suffix = f"/{partition}" if partition else ""
    if files.exists(spark, path + suffix):
        files.move(
            spark,
            path + suffix,
            _hidden_sibling_path(files.qualify_path(spark, path), "replaced") + suffix,
        )


def _hidden_sibling_path(path: str, state: str) -> str:
    """Return a unique sibling path. Its leading underscore hides it from readers of the parent directory."""
    parent, _, name = path.rpartition("/")
    return (
        f"{parent}/_{name}.{state}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )


def _require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` has non-Spark files at any partition level, so a mistyped output path cannot replace them."""
    prefix = ""
    has_unknown_files = files.is_file(spark, path)
    while not has_unknown_files and (
        entries := files.count_matches(spark, path, f"{prefix}*")
    ):
        partitions = files.list_folders(spark, path, f"{prefix}*=*")
        has_unknown_files = entries > len(partitions) + files.count_matches(
            spark, path, prefix + _SPARK_OUTPUT_GLOB
        )
        prefix += "*=*/"
    if has_unknown_files:
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark, and is left alone"
        )


def _location(spark: SparkSession, table: str) -> str:
    """Return a catalog table's location, or its default location if it does not exist yet."""
    if spark.catalog.tableExists(table):
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        }
        if "Location" not in details:
            raise ValueError(f"{table} is not a stored table, and cannot be replaced")
        return details["Location"]
    database, _, name = table.replace("`", "").rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name.lower()}"


def _register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> DataFrame:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {path!r}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def require_same_source(spark: SparkSession, source: str, state_path: str) -> None:
    """Save a fingerprint of the source table and its files to `state_path`, and raise if it differs on a rerun."""
    name = files.qualify_path(spark, source) if is_path(source) else source.lower()
    listing = "\n".join(sorted(read_table(spark, source).inputFiles()))
    size = (
        files.size_in_bytes(spark, source)
        if is_path(source) and files.exists(spark, source)
        else 0
    )
    current = f"{name} (files {sha256(f'{listing} {size}'.encode()).hexdigest()[:16]})"
    saved = files.read_text_file(spark, state_path)
    if saved is None:
        files.write_text(spark, state_path, current)
    elif saved != current:
        raise ValueError(
            f"{state_path} belongs to a run on {saved}, not on {current}; choose a new name for this run"
        )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `df` so each small partition is written as one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def is_partitioned_for_write(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether a partitioned write of a scan would produce few or large files without `repartition_for_write`."""
    per_file = (
        df.select(*partition_by, F.spark_partition_id().alias("_task"))
        .groupBy("_task", *partition_by)
        .count()
    )
    limit = f"2 * count(DISTINCT struct({', '.join(partition_by)})) + coalesce(sum(count), 0) / {_MIN_ROWS_PER_FILE}"
    return per_file.selectExpr(f"count(*) <= {limit}").first()[0]


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output equals, contains or is nested inside an input or another output."""

    def normalize(table: str) -> str:
        return (
            files.qualify_path(spark, table).rstrip("/")
            if is_path(table)
            else table.lower()
        ) + "/"

    seen = {normalize(table): table for table in inputs}
    for output in outputs:
        target = normalize(output)
        for other, name in seen.items():
            if target.startswith(other) or other.startswith(target):
                raise ValueError(f"The output {output} overlaps {name}")
        seen[target] = output


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
