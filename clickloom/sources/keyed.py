"""Atomic Parquet upserts whose cost is proportional to the size of the change.

Parquet has no MERGE, and late events touch nearly every partition, so rewriting partitions would rewrite
the table. A `KeyedTable` is instead a directory of ordinary Spark writes: a snapshot followed by change sets,
merged on read with an anti-join and a union. A write is committed once Spark creates its `_SUCCESS` marker,
and data is never modified or deleted, so an interrupted job leaves the previous state intact.

Only one writer per table is supported at a time. Directories older than the latest snapshot are only needed
to read older versions.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.operators.joins import null_safe_join
from clickloom.operators.sieve import BloomFilter
from clickloom.schemas import cast_to, schema_of
from clickloom.sources import files
from clickloom.sources.tables import empty_table, repartition_for_write

NO_POSITION = -1
# The `partition_by` spec for tables that are looked up by user.
USER_PARTITIONING = {"user_bucket": "pmod(xxhash64(user_id), 32)"}

_LAYOUT_FILE = "_layout.json"
# Stores a recent version number so the latest can be found without listing the table's full history.
_VERSION_POINTER = "_recent_version"
# Commit types: a full snapshot, a change set for some keys, and several change sets compacted into one.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"
# Change sets are compacted into a new snapshot once they reach this fraction of the current snapshot's size.
_COMPACTION_THRESHOLD = 0.2


class _Write(NamedTuple):
    version: int
    kind: str
    position: int
    builds_on: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table in which all rows for a `key` are replaced together. A key may have multiple rows.

    With `counters`, the table instead has one row per key, incremented by `add_counts`. `partition_by` maps
    partition column names to SQL expressions over the key, which enables partition pruning on read.

    Each write can record a `position`: the input offset consumed so far, such as a micro-batch ID.
    It is committed with the rows, so a restarted job can use `position` to skip input it has already applied.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Mapping[str, str] = field(default_factory=dict)
    counters: bool = False
    max_change_sets: int = 8

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has no commits."""
        version_hint = (
            files.read_text_file(self.spark, f"{self.path}/{_VERSION_POINTER}") or ""
        )
        if not version_hint.isdigit():
            version_hint = next(
                files.list_marked_folders(self.spark, self.path, "*/_SUCCESS"), "0"
            )
        version = int(version_hint)
        while self._find(version + 1):
            version += 1
        return version

    @property
    def position(self) -> int:
        """The input position recorded with the latest commit."""
        latest_commit = self._find(self.version)
        return latest_commit.position if latest_commit else NO_POSITION

    def read(
        self,
        version: int | None = None,
        where: Column | None = None,
        sieve: bool = False,
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). Later writes do not affect the returned DataFrame.

        `where` is a predicate on the key and `partition_by` columns, pushed down to every scan. With `sieve`, a Bloom
        filter lets unchanged rows skip the shuffle, which is worth the extra scan on large tables.
        """
        snapshot, change_sets = self._in_force(version)
        base = (
            self._scan(snapshot, self.schema, where)
            if snapshot
            else empty_table(self.spark, self.schema)
        )
        if not change_sets:
            return base
        log = self._log(change_sets, where)
        keys = log.select(*self.key)
        base, unchanged = BloomFilter(keys).split(base) if sieve else (base, None)
        if self.counters:
            updated = self._summed(
                null_safe_join(base, keys, self.key, "semi").union(
                    log.select(*base.columns)
                )
            )
        else:
            updated = self._fold(log) if len(change_sets) > 1 else log
        merged = null_safe_join(base, keys, self.key, "anti").union(
            updated.filter("NOT _deleted").select(*base.columns)
        )
        return unchanged.union(merged) if sieve else merged

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a `read` filter on the literal partition values of the keys in `df`."""
        rows = df.selectExpr(*self.partition_by.values()).distinct().collect()
        conditions = (
            null_safe_isin(name, {row[index] for row in rows})
            for index, name in enumerate(self.partition_by)
        )
        return reduce(operator.and_, conditions)

    def changed_keys(self, since: int, until: int | None = None) -> DataFrame:
        """Return keys upserted or deleted after version `since`, through `until` or the latest. Keys may repeat."""
        commits = map(
            self._find, range(since + 1, (self.version if until is None else until) + 1)
        )
        change_sets = [commit for commit in commits if commit.kind == _CHANGES]
        return (
            self._log(change_sets)
            if change_sets
            else empty_table(self.spark, self.schema)
        ).select(*self.key)

    def overwrite(self, df: DataFrame, position: int = NO_POSITION) -> None:
        """Replace the table's contents with `df`."""
        self._write(cast_to(df, self.schema), _SNAPSHOT, position, 0)

    def upsert(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        position: int = NO_POSITION,
    ) -> None:
        """Delete the existing rows for every key in `df` or `delete`, then insert `df`."""
        if self.counters:
            raise TypeError(f"{self.path} holds counters, which can only be added to")
        changes = cast_to(df, self.schema).withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.selectExpr(*self.key, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._append(changes, position)

    def add_counts(self, increments: DataFrame, position: int = NO_POSITION) -> None:
        """Add `increments` (one row per key) without reading stored rows. Keys with all-zero totals are dropped."""
        if not self.counters:
            raise TypeError(f"{self.path} holds no counters")
        if self.version == 0:
            self.overwrite(increments.filter(~self._all_zero()), position)
        else:
            self._append(
                cast_to(increments, self.schema).withColumn("_deleted", F.lit(False)),
                position,
            )

    def _append(self, changes: DataFrame, position: int) -> None:
        """Write a change set. If there are too many, compact the newest ones of similar size or write a snapshot.

        With size-tiered compaction, a row is rewritten a logarithmic number of times as the history grows.
        """
        self._write(changes, _CHANGES, position, self.version)
        snapshot, change_sets = self._in_force(None)
        if len(change_sets) <= self.max_change_sets:
            return
        sizes = [files.size_in_bytes(self.spark, commit.path) for commit in change_sets]
        if not snapshot or sum(sizes) >= _COMPACTION_THRESHOLD * files.size_in_bytes(
            self.spark, snapshot.path
        ):
            self.overwrite(self.read(), position)
        else:
            count = next(
                (i for i in range(2, len(change_sets)) if sizes[i] > sum(sizes[:i])),
                len(change_sets),
            )
            self._write(
                self._fold(self._log(change_sets[:count])),
                _FOLDED,
                position,
                change_sets[count - 1].builds_on,
            )

    def _write(
        self, df: DataFrame, kind: str, position: int, base_version: int
    ) -> None:
        version = self.version + 1
        if version == 1:
            layout = {
                "key": self.key,
                "partition_by": self.partition_by,
                "counters": self.counters,
            }
            layout_json = json.dumps({"schema": self.schema.jsonValue(), **layout})
            files.write_text(self.spark, f"{self.path}/{_LAYOUT_FILE}", layout_json)
        commit_path = (
            f"{self.path}/{version:010d}/{kind}_{position}_{base_version}_{uuid4().hex}"
        )
        writer = repartition_for_write(
            self._with_partitions(df), list(self.partition_by)
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(*self.partition_by).parquet(commit_path)
        files.write_text(self.spark, f"{self.path}/{_VERSION_POINTER}", str(version))

    def _find(self, version: int) -> _Write | None:
        """Return the commit for `version`, or None if there is none."""
        version_path = f"{self.path}/{version:010d}"
        for dir_name in files.list_marked_folders(self.spark, version_path, "_SUCCESS"):
            kind, position, base_version, _ = dir_name.split("_")
            return _Write(
                version,
                kind,
                int(position),
                int(base_version),
                f"{version_path}/{dir_name}",
            )
        return None

    def _in_force(self, version: int | None) -> tuple[_Write | None, list[_Write]]:
        """Return a version's base snapshot and the change sets on top of it, newest first."""
        change_sets = []
        commit = self._find(self.version if version is None else version)
        while commit and commit.kind != _SNAPSHOT:
            change_sets.append(commit)
            commit = self._find(commit.builds_on)
        return commit, change_sets

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.partition_by.items()}
        )

    def _scan(
        self, commit: _Write, schema: StructType, where: Column | None
    ) -> DataFrame:
        read_schema = (
            self._with_partitions(empty_table(self.spark, schema)).schema
            if self.partition_by
            else schema
        )
        df = self.spark.read.schema(read_schema).parquet(commit.path)
        return (df if where is None else df.filter(where)).selectExpr(*schema.names)

    def _log(self, commits: Sequence[_Write], where: Column | None = None) -> DataFrame:
        schema = schema_of(self.schema, _deleted="boolean")
        dfs = (
            self._scan(commit, schema, where).withColumn(
                "_version", F.lit(commit.version)
            )
            for commit in commits
        )
        return reduce(DataFrame.unionByName, dfs)

    def _fold(self, log: DataFrame) -> DataFrame:
        """Compact a change log into a single equivalent change set."""
        if self.counters:
            return self._summed(log)
        latest_versions = log.groupBy(*self.key).agg(
            F.expr("max(_version) AS _version")
        )
        return null_safe_join(
            log, latest_versions, [*self.key, "_version"], "semi"
        ).drop("_version")

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}")
            for name in self.schema.names
            if name not in self.key
        )
        return cast_to(df.groupBy(*self.key).agg(*sum_exprs), self.schema).withColumn(
            "_deleted", self._all_zero()
        )

    def _all_zero(self) -> Column:
        return F.expr(
            " AND ".join(
                f"{name} = 0" for name in self.schema.names if name not in self.key
            )
        )


def null_safe_isin(column: str, values: set) -> Column:
    """Build a null-safe `isin` predicate that supports partition pruning."""
    in_values = F.col(column).isin(sorted(values - {None}))
    return in_values | F.col(column).isNull() if None in values else in_values


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the keyed table at `path`."""
    layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    return KeyedTable(
        spark, path, StructType.fromJson(layout.pop("schema")), **layout
    ).read()
