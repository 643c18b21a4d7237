"""Test streaming jobs with out-of-order batches, restarts, and batch replay after a write."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.affinity.duckdb_sql import PAIR_COUNTS_ACROSS_CATEGORIES
from clickloom.funnels.duckdb_sql import FUNNEL
from clickloom.ingest.duckdb_sql import ENRICHED_HITS
from clickloom.ingest.lines import invalid_lines, parse_lines, valid_events
from clickloom.models.queries import store_with_model
from clickloom.sources.shop import EVENTS, HITS, LINES, PRODUCTS
from clickloom.streaming import counters, duckdb_sql, events, timelines
from clickloom.streaming.runner import StreamSource
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.exact_ridge import ExactRidge, purchases
from tests.made_up import (
    at,
    event,
    read_rows,
    corrupt_parquet_files,
    write_rows,
    write_shop,
)
from tests.stopping import stop_after_write


class StreamSourceDirectory:
    """A streaming source directory that receives a table's shuffled rows in three batches."""

    def __init__(self, base_dir: Path, table, data_dir):
        self.feed = StreamSource(str(base_dir / "inbox"), files_per_batch=1)
        self.output = str(base_dir / "output")
        self._schema = table.schema
        self._rows = read_rows(table.path(data_dir))
        random.Random(4).shuffle(self._rows)

    def deliver(self, *batch_indices):
        for batch_index in batch_indices:
            write_rows(
                f"{self.feed.source}/{batch_index}.parquet",
                self._rows[batch_index::3],
                self._schema,
            )

    def run_with_restart(self, job):
        self.deliver(0, 1)
        job()
        self.deliver(2)
        return job().table

    def run_with_replay(self, job, stopped_after):
        self.deliver(0, 1)
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_after_write(
            self.output, stopped_after
        ):
            job()
        self.deliver(2)
        return job().table


parametrize_update_jobs = pytest.mark.parametrize(
    ("job", "stopped_after", "sql"),
    [
        (counters.funnel, 3, FUNNEL),
        (counters.revenue_windows, 2, duckdb_sql.REVENUE_WINDOWS),
        (counters.trending_products, 3, duckdb_sql.TRENDING_PRODUCTS),
        (counters.pair_counts, 3, PAIR_COUNTS_ACROSS_CATEGORIES),
        (timelines.sessions, 2, duckdb_sql.SESSIONS),
        (timelines.cart_outcomes, 3, duckdb_sql.CART_OUTCOMES),
    ],
    ids=["funnel", "revenue", "trending", "pairs", "sessions", "carts"],
)


@parametrize_update_jobs
def test_ordered_batches_followed_by_late_events_match_reference_sql(
    spark, tmp_path, job, stopped_after, sql
):
    batches = [
        [
            event("a", 1, "2025-03-01T23:50:00", "add_to_cart", 5),
            event("b", 2, "2025-03-01T23:55:00", "purchase", 6),
        ],
        [
            event("c", 1, "2025-03-02T00:30:00", "purchase", 5),
            event("d", 2, "2025-03-02T00:10:00", "add_to_cart", 5),
        ],
        [event("e", 1, "2025-03-04T00:00:00", "product_view", 6)],
        [event("f", 1, "2025-03-01T23:00:00", "add_to_cart", 5)],
        [event("g", 1, "2025-03-01T23:25:00", "purchase", 5)],
    ]
    stream = StreamSource(f"{tmp_path}/inbox", files_per_batch=1, state_partitions=1)
    for index, rows in enumerate(batches):
        os.utime(
            write_rows(f"{stream.source}/{index}.parquet", rows, EVENTS.schema),
            (index + 1, index + 1),
        )
    data_dir = write_shop(tmp_path / "shop", raw_events=sum(batches, []))
    assert_matches_sql(job(spark, stream, f"{tmp_path}/output").table, data_dir, sql)
    assert not list(tmp_path.glob("output/checkpoint/state/0/1"))


@pytest.mark.parametrize(
    ("job", "untouched"),
    [
        (counters.revenue_windows, ["windows/*/*"]),
        (counters.pair_counts, ["pairs/*/*", "touches/*/*/*"]),
        (timelines.sessions, ["sessions/*/*/*/*"]),
        (timelines.cart_outcomes, ["outcomes/*/*/*", "purchases/*/*/*"]),
    ],
    ids=["revenue", "pairs", "sessions", "carts"],
)
def test_batch_prunes_partitions_for_other_dates_and_users(
    spark, tmp_path, job, untouched
):
    def run_batch(user_id, *days):
        steps = [("add_to_cart", 5), ("purchase", 6)]
        rows = [
            event(f"{day}{step}", user_id, f"2025-03-{day}T10:00:00", *step)
            for day in days
            for step in steps
        ]
        write_rows(f"{tmp_path}/inbox/{user_id}.parquet", rows, EVENTS.schema)
        job(
            spark,
            StreamSource(f"{tmp_path}/inbox", state_partitions=1),
            f"{tmp_path}/output",
        )

    run_batch(1, 15)
    for pattern in untouched:
        corrupt_parquet_files(tmp_path / "output", pattern)
    run_batch(2, 10, 20)


@parametrize_update_jobs
def test_batch_replay_is_idempotent(
    spark, awkward_shop, tmp_path, job, stopped_after, sql
):
    source = StreamSourceDirectory(tmp_path, EVENTS, awkward_shop)
    result_df = source.run_with_replay(
        lambda: job(spark, source.feed, source.output), stopped_after
    )
    assert_matches_sql(result_df, awkward_shop, sql)


def test_ingest_writes_events_quarantine_and_audit_exactly_once(
    spark, awkward_shop, tmp_path
):
    source = StreamSourceDirectory(tmp_path, LINES, awkward_shop)
    audit_df = source.run_with_replay(
        lambda: events.ingest_lines(spark, source.feed, source.output), stopped_after=2
    )
    parsed_df = parse_lines(LINES.read(spark, awkward_shop))
    assert_rows(
        audit_df,
        [
            (*key, n)
            for key, n in Counter(
                parsed_df.select("file_name", "status").collect()
            ).items()
        ],
    )
    assert_rows(
        spark.read.parquet(f"{source.output}/events").drop("batch_id"),
        valid_events(parsed_df),
    )
    assert_rows(
        spark.read.parquet(f"{source.output}/quarantine").drop("batch_id"),
        invalid_lines(parsed_df),
    )


def test_events_are_deduplicated_across_restarts(spark, awkward_shop, tmp_path):
    source = StreamSourceDirectory(tmp_path, EVENTS, awkward_shop)
    result_df = source.run_with_restart(
        lambda: events.deduplicate(spark, source.feed, source.output)
    )
    assert_matches_sql(result_df, awkward_shop, duckdb_sql.DISTINCT_EVENTS)


def test_hits_are_enriched_exactly_once_across_restarts(spark, awkward_shop, tmp_path):
    source = StreamSourceDirectory(tmp_path, HITS, awkward_shop)
    df = source.run_with_restart(
        lambda: events.enrich(
            spark, source.feed, PRODUCTS.path(awkward_shop), source.output
        )
    )
    assert_matches_sql(df, awkward_shop, ENRICHED_HITS)
    assert Path(source.output, "events", "event_date=2025-03-09").is_dir()


def test_carts_are_scored_exactly_once_by_stored_model(spark, small_shop, tmp_path):
    source = StreamSourceDirectory(tmp_path, EVENTS, small_shop)
    store = store_with_model(spark, small_shop)
    result_df = source.run_with_restart(
        lambda: events.score_carts(spark, source.feed, store, source.output)
    )
    model = ExactRidge(purchases(small_shop))
    carts = sql_rows(
        small_shop,
        "SELECT DISTINCT event_id, user_id, product_id, category FROM raw_events WHERE event_type = 'add_to_cart'",
    )
    assert_rows(
        result_df,
        [
            (*cart, None if cart[2] is None else model.predict(*cart[2:]))
            for cart in carts
        ],
    )


def test_late_events_merge_sessions_and_convert_cart_at_timeout_boundary(
    spark, tmp_path
):
    stream = StreamSource(f"{tmp_path}/inbox")
    initial_events = [
        event("a", 1, "2025-03-01T10:00:00"),
        event("b", 1, "2025-03-01T11:00:59"),
        event("c", 2, "2025-03-01T09:30:30", "add_to_cart", 5),
    ]
    late_events = [
        event("d", 1, "2025-03-01T10:30:30"),
        event("e", 2, "2025-03-01T10:30:30", "purchase", 5),
    ]
    snapshots = []
    for index, rows in enumerate([initial_events, late_events]):
        write_rows(f"{stream.source}/{index}.parquet", rows, EVENTS.schema)
        sessions_df = timelines.sessions(
            spark, stream, f"{tmp_path}/sessions"
        ).table.filter("user_id = 1")
        cart = timelines.cart_outcomes(spark, stream, f"{tmp_path}/carts").table.first()
        snapshots.append(
            (
                [row.total_events for row in sessions_df.collect()],
                cart.outcome,
                cart.purchased_at,
            )
        )
    assert snapshots == [
        ([1, 1], "abandoned", None),
        ([3], "purchased", at("2025-03-01T10:30:30")),
    ]
