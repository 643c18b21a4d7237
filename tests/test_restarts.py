"""Test that jobs produce the same tables regardless of input batching, replays or interruptions."""

import random
from pathlib import Path

import pytest

from clickloom import schemas
from clickloom.affinity import duckdb_sql as affinity_sql
from clickloom.affinity.jobs import update_product_pairs
from clickloom.audience.duckdb_sql import ROBOTS
from clickloom.audience.jobs import remove_robots
from clickloom.catalog.duckdb_sql import CURRENT_PRODUCTS
from clickloom.catalog.jobs import apply_product_changes
from clickloom.funnels import duckdb_sql as funnels_sql
from clickloom.funnels.jobs import update_daily_funnel
from clickloom.ingest.duckdb_sql import MERGED_EVENTS
from clickloom.ingest.jobs import merge_deliveries, read_merged_events
from clickloom.models.duckdb_sql import TRAINING_SET
from clickloom.plans import batches
from clickloom.sessions import duckdb_sql as sessions_sql
from clickloom.sessions.jobs import update_sessions
from clickloom.sources.shop import DELIVERIES, EVENTS, HITS, PRODUCT_CHANGES, PRODUCTS
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.made_up import (
    at,
    event,
    read_rows,
    corrupt_parquet_files,
    write_rows,
    write_shop,
)
from tests.stopping import Stopped, stop, stop_after_write


def update_pairs(spark, source, deliveries, output):
    return update_product_pairs(
        spark, source, deliveries, f"{output}/state", f"{output}/pairs"
    )


@pytest.mark.parametrize(
    ("job", "start", "changes", "writes", "sql"),
    [
        (merge_deliveries, EVENTS, DELIVERIES, 1, MERGED_EVENTS),
        (apply_product_changes, PRODUCTS, PRODUCT_CHANGES, 1, CURRENT_PRODUCTS),
        (update_sessions, EVENTS, DELIVERIES, 3, sessions_sql.UPDATED_SESSIONS),
        (update_daily_funnel, EVENTS, DELIVERIES, 2, funnels_sql.UPDATED_DAILY_FUNNEL),
        (update_pairs, EVENTS, DELIVERIES, 4, affinity_sql.UPDATED_PRODUCT_LIFT),
    ],
    ids=["events", "products", "sessions", "daily_funnel", "pairs"],
)
def test_updates_handle_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_shop, tmp_path, job, start, changes, writes, sql
):
    rows = read_rows(changes.path(awkward_shop))
    random.Random(2).shuffle(rows)
    first_batch, second_batch = (
        write_rows(tmp_path / f"batch{n}.parquet", rows[n::2], changes.schema)
        for n in range(2)
    )
    output_path = f"{tmp_path}/stored"
    with pytest.raises(Stopped), stop_after_write(output_path, 1 + writes):
        job(spark, start.path(awkward_shop), first_batch, output_path)
    with pytest.raises(Stopped), stop_after_write(output_path, 1):
        job(spark, start.path(awkward_shop), second_batch, output_path)
    assert_matches_sql(
        job(spark, start.path(awkward_shop), first_batch, output_path).table,
        awkward_shop,
        sql,
    )


def test_update_recomputes_only_affected_keys_and_removes_stale_rows(spark, tmp_path):
    rows = [
        event(event_id, user, f"2025-03-0{user}T10:00:00")
        for user, event_id in enumerate("abc", start=1)
    ]
    duplicate_event = rows[0]
    corrected_event = event("b", 7, "2025-03-07T10:00:00")
    source_path = write_rows(tmp_path / "events.parquet", rows, schemas.EVENTS)
    deliveries_path = write_rows(
        tmp_path / "late.parquet",
        [
            (n, at("2025-04-01"), *row)
            for n, row in enumerate([duplicate_event, corrected_event])
        ],
        schemas.DELIVERIES,
    )
    merge_deliveries(spark, source_path, deliveries_path, f"{tmp_path}/merged")
    assert_rows(
        read_merged_events(spark, f"{tmp_path}/merged"),
        [duplicate_event, corrected_event, rows[2]],
    )
    sessions_result = update_sessions(
        spark, source_path, deliveries_path, f"{tmp_path}/sessions"
    )
    assert sessions_result.report["users_redone"] == 2
    assert_rows(
        sessions_result.table.select("session_id"), [("1-1",), ("3-1",), ("7-1",)]
    )
    funnel_result = update_daily_funnel(
        spark, source_path, deliveries_path, f"{tmp_path}/funnel"
    )
    assert funnel_result.report["dates_restated"] == 2
    assert_rows(funnel_result.table.selectExpr("day(event_date)"), [(1,), (3,), (7,)])


@pytest.mark.parametrize("job", [update_sessions, update_daily_funnel, update_pairs])
def test_update_reads_only_affected_partitions_and_noop_writes_nothing(
    spark, tmp_path, job
):
    rows = [
        event(f"e{day}", 1, f"2025-03-0{day}T10:00:00", "product_view", day)
        for day in range(1, 6)
    ]
    corrected_event = event("e2", 1, "2025-03-03T10:10:00", "product_view", 3)
    shop = write_shop(
        tmp_path, raw_events=rows, late_events=[(1, at("2025-04-01"), *corrected_event)]
    )
    empty_batch = write_rows(tmp_path / "nothing.parquet", [], schemas.DELIVERIES)
    output_path = tmp_path / "stored"
    job(spark, EVENTS.path(shop), empty_batch, str(output_path))
    corrupt_parquet_files(output_path, "**/events/event_date=2025-03-0[145]")
    sql_by_job = {
        update_sessions: sessions_sql.UPDATED_SESSIONS,
        update_daily_funnel: funnels_sql.UPDATED_DAILY_FUNNEL,
    }
    updated_df = job(
        spark, f"{tmp_path}/gone.parquet", DELIVERIES.path(shop), str(output_path)
    ).table
    assert_matches_sql(
        updated_df, shop, sql_by_job.get(job, affinity_sql.UPDATED_PRODUCT_LIFT)
    )

    corrupt_parquet_files(output_path, "**/events/event_date=*")
    paths_before = set(output_path.rglob("*"))
    job(spark, EVENTS.path(shop), DELIVERIES.path(shop), str(output_path))
    assert set(output_path.rglob("*")) == paths_before


def test_analytics_recovers_from_failure_between_table_writes(
    spark, small_shop, tmp_path, monkeypatch
):
    args = spark, EVENTS.path(small_shop), f"{tmp_path}/funnel", f"{tmp_path}/pairs"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(batches, "build_product_pairs", stop)
        batches.run_analytics(*args)
    result = batches.run_analytics(*args)
    assert result.report == {"events_read": len(read_rows(EVENTS.path(small_shop)))}
    assert [row.step_order for row in result.table.collect()] == [0, 1, 2, 3] * (
        result.table.count() // 4
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/pairs"), small_shop, affinity_sql.PRODUCT_LIFT
    )


def test_restarted_refresh_rebuilds_only_incomplete_outputs(
    spark, awkward_shop, small_shop, tmp_path, monkeypatch
):
    args = spark, EVENTS.path(awkward_shop), str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(batches, "build_funnel", stop)
        batches.refresh_all(*args)
    result = batches.refresh_all(*args)
    assert result.report == {"built": ["funnel"]}
    totals_sql = f"""
        SELECT 'sessions', count(*), (SELECT count(user_id) FROM raw_events) FROM ({sessions_sql.SESSIONS})
        UNION ALL SELECT 'funnel', count(*), sum(sessions) FROM ({funnels_sql.FUNNEL})
        UNION ALL SELECT 'product_pairs', count(*), sum(co_occurrence_count) FROM ({affinity_sql.PRODUCT_LIFT})
        UNION ALL SELECT 'model', count(DISTINCT [category]) + 2, count(*) FROM ({TRAINING_SET})"""
    assert_rows(result.table, sql_rows(awkward_shop, totals_sql))
    with pytest.raises(ValueError, match="new name"):
        batches.refresh_all(spark, EVENTS.path(small_shop), str(tmp_path))


def test_refresh_validates_source_schema_before_writing(spark, small_shop, tmp_path):
    with pytest.raises(schemas.SchemaError):
        batches.refresh_all(spark, HITS.path(small_shop), str(tmp_path))
    assert not any(Path(tmp_path).iterdir())


def test_remove_robots_preserves_non_bot_events(spark, awkward_shop, tmp_path):
    bots_df = remove_robots(
        spark, EVENTS.path(awkward_shop), f"{tmp_path}/robots", f"{tmp_path}/events"
    ).table
    assert not bots_df.isEmpty()
    expected_sql = f"SELECT * FROM raw_events ANTI JOIN ({ROBOTS}) USING (user_id)"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/events"), awkward_shop, expected_sql
    )
