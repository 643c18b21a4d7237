"""Test sessionization rules on small, hand-checkable inputs and on data skewed towards one user."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickloom.audience.users import detect_bots
from clickloom.funnels import queries as funnel_queries
from clickloom.funnels.duckdb_sql import ORDERED_FUNNEL
from clickloom.funnels.sessions import ordered_funnel
from clickloom.funnels.visits import funnel
from clickloom.operators import skew
from clickloom.plans.settings import configured
from clickloom.sessions import duckdb_sql, jobs, queries
from clickloom.sessions.cutting import (
    sessionize,
    distinct_slotted_events,
    summarize_slots,
    timed_sessions,
)
from clickloom.sessions.labels import label_events
from clickloom.sessions.paths import top_paths
from clickloom.sessions.reports import concurrency
from clickloom.sources.shop import EVENTS
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.made_up import at, event, events_frame, to_decimal


def test_gaps_and_durations_count_time_unit_boundaries(spark):
    rows = [
        event("a", 1, "2024-01-01T10:00:00"),
        event("b", 1, "2024-01-01T10:30:59"),
        event("c", 1, "2024-01-01T11:01:00", "purchase", revenue="40"),
        event("d", 2, "2024-01-01T23:59:59.9"),
        event("e", 2, "2024-01-02T00:00:00.1"),
        event("g", 3, "2025-03-09T01:59:00", device="later", revenue=None),
        event("f", 3, "2025-03-09T01:59:00", device=None, revenue=None),
        event("h", 3, "2025-03-09T03:00:00"),
    ]
    sessions_df = sessionize(events_frame(spark, rows))
    assert_rows(
        sessions_df.select(
            "session_id",
            "duration_seconds",
            "total_events",
            "session_revenue",
            "converted",
            "device",
        ),
        [
            ("1-1", 1859, 2, to_decimal("0.00"), False, "pc"),
            ("1-2", 0, 1, to_decimal("40.00"), True, "pc"),
            ("2-1", 1, 2, to_decimal("0.00"), False, "pc"),
            ("3-1", 0, 2, None, False, None),
            ("3-2", 0, 1, to_decimal("0.00"), False, "pc"),
        ],
    )


def test_first_null_timestamp_continues_session_and_later_nulls_start_new_sessions(
    spark,
):
    noon = "2024-01-01T12:00:00"
    events_df = events_frame(
        spark,
        [
            event("z", 1, noon),
            *[event("a", 1, None)] * 2,
            event("b", 2, None),
            event("c", None, noon),
        ],
    )
    assert_rows(
        sessionize(events_df).select("session_id", "total_events", "duration_seconds"),
        [("1-1", 2, 0), ("1-2", 1, None), ("2-1", 1, None)],
    )
    assert_rows(
        label_events(events_df).select(
            "session_id",
            "event_position",
            "event_id",
            "prev_event_ts",
            "is_new_session",
        ),
        [
            ("1-1", 1, "z", None, 1),
            ("1-1", 2, "a", at(noon), 0),
            ("1-2", 1, "a", None, 1),
            ("2-1", 1, "b", None, 1),
        ],
    )


@pytest.mark.parametrize("gap", [0, 7, 720])
def test_build_sessions_applies_inactivity_timeout_and_reports_counts(
    spark, awkward_shop, gap
):
    EVENTS.read(spark, awkward_shop).createOrReplaceTempView("named_events")
    report = jobs.build_sessions(spark, "named_events", "named_sessions", gap).report
    sql = f"SELECT * EXCLUDE (session_no) FROM {duckdb_sql.session_summary_sql(duckdb_sql.numbered('raw_events', gap))}"
    assert_matches_sql(spark.table("named_sessions"), awkward_shop, sql)
    totals = sql_rows(
        awkward_shop, f"SELECT count(*), count(*) FILTER (converted) FROM ({sql})"
    )
    assert [(report["total_sessions"], report["converted_sessions"])] == totals


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.sessions, duckdb_sql.SESSIONS),
        (queries.event_labels, duckdb_sql.EVENT_LABELS),
        (queries.event_transitions, duckdb_sql.EVENT_TRANSITIONS),
        (queries.top_paths, duckdb_sql.TOP_PATHS),
        (funnel_queries.ordered_funnel, ORDERED_FUNNEL),
    ],
    ids=["sessions", "labels", "transitions", "paths", "ordered_funnel"],
)
def test_skew_handling_preserves_query_results(
    spark, awkward_shop, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "CROWD_ROWS", 2)
    assert_matches_sql(query(spark, awkward_shop), awkward_shop, sql)


def test_single_user_burst_within_slot_is_spread_across_partitions(spark):
    burst_df = spark.range(600_000).selectExpr(
        "string(id) AS event_id",
        "1L AS user_id",
        "TIMESTAMP_NTZ '2025-03-01 10:00:00' + id * INTERVAL 0.001 SECONDS AS event_timestamp",
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = [
            size
            for _, size in distinct_slotted_events(burst_df, 30)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 350_000


def test_long_paths_remain_distinct_despite_xor_hash_collision(spark):
    positions = range(257, 390, 2)
    hash_diffs_df = spark.sql(
        f"SELECT xxhash64(id, 'C') ^ xxhash64(id, 'D') FROM range({positions.start}, {positions.stop}, 2)"
    )
    # Given 65 or more 64-bit values, Gaussian elimination always finds a non-empty subset that XORs to zero.
    basis = {}
    for position, (hash_diff,) in zip(positions, hash_diffs_df.collect()):
        hash_diff, collision_positions = hash_diff % 2**64, {position}
        while hash_diff.bit_length() in basis:
            basis_vector, basis_positions = basis[hash_diff.bit_length()]
            hash_diff, collision_positions = (
                hash_diff ^ basis_vector,
                collision_positions ^ basis_positions,
            )
        if hash_diff == 0:
            break
        basis[hash_diff.bit_length()] = hash_diff, collision_positions
    paths = [
        [
            (
                "purchase"
                if step in changed_steps
                else ("page_view", "product_view")[step % 2]
            )
            for step in range(1, 391)
        ]
        for changed_steps in ((), collision_positions)
    ]
    rows = [
        event(f"{user}-{step:03}", user, "2025-03-01T10:00:00", event_type)
        for user, path in enumerate(paths)
        for step, event_type in enumerate(path)
    ]
    expected = [(rank, ">".join(path), 1, 1) for rank, path in enumerate(paths, 1)]
    assert_rows(top_paths(events_frame(spark, rows)), expected)


def test_build_sessions_accepts_narrower_types_and_missing_unused_columns(
    spark, tmp_path
):
    events_df = events_frame(spark, [event("a", 7, "2025-03-01T10:00:00")])
    events_df.selectExpr("int(user_id)", "* EXCEPT (user_id, category)").write.parquet(
        f"{tmp_path}/events"
    )
    assert jobs.build_sessions(
        spark, f"{tmp_path}/events", f"{tmp_path}/sessions"
    ).table.first()[:2] == ("7-1", 7)


def test_sessionize_rejects_negative_timeout(spark):
    with pytest.raises(ValueError, match="negative"):
        sessionize(events_frame(spark, []), -1)


def test_multi_day_session_is_aggregated_into_slots_before_sorting(spark):
    seconds = 3 * 86_400
    events_df = spark.range(seconds).selectExpr(
        "1L AS user_id",
        "TIMESTAMP_NTZ '2025-03-08' + INTERVAL 1 SECOND * id AS event_timestamp",
        *(
            f"string(id) AS {name}"
            for name in ("event_id", "event_type", "device", "traffic_source")
        ),
        "0.01 AS revenue",
    )
    assert summarize_slots(events_df, 30).count() == 3 * 144
    sessions_df = timed_sessions(events_df)
    assert_rows(
        sessions_df.select("total_events", "duration_seconds", "device"),
        [(seconds, seconds - 1, "0")],
    )
    assert_rows(
        concurrency(sessions_df).groupBy("open_sessions").count(), [(1, 3 * 1440)]
    )


@pytest.mark.parametrize("count", [9, 100])
def test_multi_chunk_paths_remain_distinct_and_untruncated(spark, awkward_shop, count):
    sql = f"SELECT * FROM ({duckdb_sql.TOP_PATHS}) WHERE path_rank <= {count}"
    assert_matches_sql(
        top_paths(EVENTS.read(spark, awkward_shop), count, piece_steps=2),
        awkward_shop,
        sql,
    )


def test_funnels_support_custom_steps_and_segments(spark):
    event_types = ["buy now", "look", "look", "buy now"]
    events_df = events_frame(
        spark,
        [
            event(str(n), 1, f"2024-01-01T10:{7 * n:02}:00", event_type)
            for n, event_type in enumerate(event_types)
        ],
    )
    assert_rows(
        funnel(events_df, ["look", "ask", "buy now"], ["device"]).select(
            "step", "drop_off_pct"
        ),
        [("look", 0.0), ("ask", 100.0), ("buy now", None)],
    )
    ordered_funnel_df = ordered_funnel(events_df, ["look", "look", "buy now", "look"])
    assert_rows(
        ordered_funnel_df.select("step_order", "sessions", "avg_seconds"),
        [(0, 1, None), (1, 1, 420.0), (2, 1, 420.0), (3, 0, None)],
    )


def test_detect_bots_flags_at_thresholds_and_ignores_duplicates(spark):
    def create_burst(user, size, interval_seconds):
        start = at("2024-01-01T10:00:00")
        return [
            event(
                f"{user}-{n}",
                user,
                str(start + timedelta(seconds=n * interval_seconds)),
            )
            for n in range(size)
        ]

    rows = (
        create_burst(1, 20, 1)
        + create_burst(2, 100, 60)
        + create_burst(3, 100, 0)
        + create_burst(4, 19, 1) * 9
        + create_burst(5, 99, 60)
    )
    assert_rows(
        detect_bots(events_frame(spark, rows)).select("user_id", "reason"),
        [(1, "rate"), (2, "size"), (3, "both")],
    )
