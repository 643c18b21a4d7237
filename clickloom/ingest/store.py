"""Versioned event stores that upsert late and corrected deliveries."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import event_date
from clickloom.operators.sieve import BloomFilter, distinct_rows
from clickloom.plans.scratch import materialize
from clickloom.schemas import EVENTS, schema_of
from clickloom.sources import files
from clickloom.sources.keyed import KeyedTable, null_safe_isin
from clickloom.sources.tables import (
    is_partitioned_for_write,
    is_path,
    read_table,
    replace_table,
)

# Most of an event's bytes are its random id, which Snappy cannot compress.
EVENT_COMPRESSION = "zstd"

_DETAILS = EVENTS.names[1:]
_DELIVERED = schema_of(EVENTS, delivery_id="long")
_DATED = schema_of(EVENTS, event_date="date")
_EVENT_DATES = schema_of(id_hash="long", event_date="date")
_ID_HASH = "xxhash64(event_id) AS id_hash"
# Concurrent writers, one per date partition, let a task skip sorting its events before the write.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the event columns and `delivery_id` of the row with the highest `delivery_id` for each event."""
    latest = F.expr(
        f"max_by(struct({', '.join(_DETAILS)}, delivery_id), delivery_id) AS newest"
    )
    return deliveries.groupBy("event_id").agg(latest).select("event_id", "newest.*")


class EventStore:
    """A merge-on-read store that combines a base event table with the deliveries stored at `path`.

    A merge writes only the delivered rows: the base table is neither read nor rewritten, and must not change.
    The base table is version 0, and each merge creates a new version. A derived table records the version that it
    reflects, so it can catch up after any number of merges.
    """

    def __init__(self, start: DataFrame, path: str):
        self._start = start
        self._delivered = KeyedTable(
            start.sparkSession, path, _DELIVERED, key=["event_id"]
        )

    @property
    def version(self) -> int:
        """The latest version number."""
        return self._delivered.version

    def merge(self, deliveries: DataFrame) -> int:
        """Upsert deliveries newer than those stored, regardless of arrival order, and return the latest version."""
        existing = self._delivered.read().selectExpr(
            "event_id", "delivery_id AS stored_id"
        )
        incoming = materialize(latest_deliveries(deliveries))
        joined = incoming.join(
            existing.join(incoming, "event_id", "semi"), "event_id", "left"
        )
        updates = (
            materialize(joined.filter("stored_id IS NULL OR delivery_id > stored_id"))
            if self.version
            else incoming
        )
        if not (self.version and updates.isEmpty()):
            self._delivered.upsert(updates)
        return self.version

    def events(self, version: int | None = None) -> DataFrame:
        """Return the events at `version` (default: latest). Base table duplicates remain unless redelivered."""
        delivered = self._delivered.read(version).drop("delivery_id")
        return self._start.join(delivered, "event_id", "anti").union(delivered)

    def with_merge_actions(self) -> DataFrame:
        """Mark each event `inserted`, `updated` or `unchanged` against the base table, which must be deduplicated."""
        details = f"struct({', '.join(_DETAILS)})"
        base = self._start.selectExpr("event_id", f"{details} AS loaded")
        delivered = self._delivered.read().selectExpr(
            "event_id", f"{details} AS delivered"
        )
        action = "CASE WHEN loaded IS NULL THEN 'inserted' WHEN delivered != loaded THEN 'updated' ELSE 'unchanged' END"
        return (
            base.join(delivered, "event_id", "full")
            .selectExpr(
                "event_id",
                "coalesce(delivered, loaded) AS event",
                f"{action} AS merge_action",
            )
            .select("event_id", "event.*", "merge_action")
        )


class DatedEventStore(EventStore):
    """An `EventStore` for incrementally updating derived tables, which reads only the affected date partitions.

    On first use it copies the distinct events of `source` to `<path>/events`, partitioned by date, and builds a
    narrow index from id hash to date at `<path>/dates_by_hash`. A hash collision can only cause an extra partition
    to be read. The source is not read again, and an update shuffles few events beyond the redelivered ones.
    """

    def __init__(self, spark: SparkSession, source: str, path: str):
        events_path = f"{path}/events"
        index_path = f"{path}/dates_by_hash"
        if not files.exists(spark, events_path):
            # A catalog name, such as a temp view, may resolve only in the caller's session.
            write_session = (
                _clone_session_for_write(spark) if is_path(source) else spark
            )
            events = read_table(write_session, source, EVENTS).select("*", event_date())
            partition_cols = ["event_date"]
            deduplicated = distinct_rows(events, partition_cols)
            is_partitioned = is_partitioned_for_write(events, partition_cols)
            replace_table(
                deduplicated,
                events_path,
                partition_cols,
                is_partitioned,
                EVENT_COMPRESSION,
            )
        self._dated = spark.read.schema(_DATED).parquet(events_path)
        if not files.exists(spark, index_path):
            replace_table(self._dated.selectExpr(_ID_HASH, "event_date"), index_path)
        self._dates = spark.read.schema(_EVENT_DATES).parquet(index_path)
        super().__init__(self._dated.drop("event_date"), f"{path}/deliveries")

    def events_on(self, dates: set[date | None], version: int) -> DataFrame:
        """Return the events on `dates` at `version`, with `event_date`. `None` selects events with no timestamp."""
        delivered = self._delivered.read(version).select(*EVENTS.names, event_date())
        date_filter = null_safe_isin("event_date", dates)
        return (
            BloomFilter(delivered.select("event_id"))
            .anti_join(self._dated.filter(date_filter))
            .union(delivered.filter(date_filter))
        )

    def changed_events(self, since: int, until: int) -> DataFrame:
        """Return the change feed between two versions: old rows with `sign` -1 and new rows with `sign` 1."""
        ids = self._delivered.changed_keys(since, until)
        dates = collect_event_dates(
            BloomFilter(ids.selectExpr(_ID_HASH)).semi_join(self._dates)
        )
        base = BloomFilter(ids).semi_join(
            self._dated.filter(null_safe_isin("event_date", dates))
        )
        before, after = (
            self._delivered.read(version).join(ids, "event_id", "semi")
            for version in (since, until)
        )
        base_only = base.join(before, "event_id", "anti")
        old_rows = base_only.drop("event_date").union(before.drop("delivery_id"))
        changes = old_rows.selectExpr("*", "-1 AS sign").union(
            after.selectExpr(*EVENTS.names, "1")
        )
        return (
            changes.groupBy(*EVENTS.names)
            .agg(F.expr("sum(sign) AS sign"), event_date())
            .filter("sign != 0")
        )

    def catch_up(
        self, tables: Sequence[KeyedTable], deliveries: DataFrame
    ) -> Iterator[tuple[DataFrame, int]]:
        """Merge `deliveries`, then yield each batch of `changed_events` for derived tables to apply, with its version.

        The caller must write to the `tables` whose position is below that version, always in the same order, using
        the version as the new position. If an interrupted run left the tables at different versions, the unfinished
        batch is yielded first.
        """
        for since, until in pairwise(
            sorted({self.merge(deliveries), *(table.position for table in tables)})
        ):
            yield materialize(self.changed_events(since, until)), until


def _clone_session_for_write(spark: SparkSession) -> SparkSession:
    """Clone the session and its config, enabling concurrent output file writers by default.

    A separate session is needed because a write in another thread fails if this setting changes after it was planned.
    """
    session = spark.newSession()
    for key, value in {**_OPEN_FILES, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def collect_event_dates(df: DataFrame) -> set[date | None]:
    """Collect the distinct `event_date` values to the driver."""
    return {day for day, in df.select("event_date").distinct().collect()}
