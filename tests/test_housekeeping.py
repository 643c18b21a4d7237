"""Test release publishing, data retention, event lateness and demand forecasting."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from clickloom import schemas
from clickloom.functions.events import event_date
from clickloom.ingest import retention
from clickloom.ingest.duckdb_sql import RETAINED_EVENTS
from clickloom.ingest.lateness import HORIZON_MINUTES, lateness_by_horizon
from clickloom.ingest.lines import event_times
from clickloom.ingest.queries import RETENTION_RUNS, event_lateness
from clickloom.models.demand import forecast_demand
from clickloom.models.queries import HELD_OUT_FROM, demand_forecast
from clickloom.plans import releases
from clickloom.sources.shop import EVENTS, LINES
from clickloom.sources.tables import replace_table, create_local_table
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.made_up import at
from tests.stopping import Stopped, stop


def test_release_is_atomic_sorted_and_tied_to_one_source(
    spark, small_shop, tmp_path, monkeypatch
):
    location = str(tmp_path / "shop")
    narrow_path = str(tmp_path / "narrow")
    id_exprs = (
        "int(user_id % 1000) AS user_id",
        "smallint(product_id % 30) AS product_id",
    )
    replace_table(
        EVENTS.read(spark, small_shop).selectExpr(
            "* EXCEPT (user_id, product_id)", *id_exprs, "1 AS x"
        ),
        narrow_path,
    )
    first_diff = releases.publish_release(
        spark, EVENTS.path(small_shop), location, "one"
    ).table.collect()
    assert all(row.old_rows == 0 < row.added_rows == row.new_rows for row in first_diff)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setitem(releases.OUTPUTS, "funnel", (stop, ()))
        releases.publish_release(spark, narrow_path, location, "two")
    published = releases.read_release(spark, location)
    assert {row.output_name: row.new_rows for row in first_diff} == {
        name: df.count() for name, df in published.items()
    }
    with pytest.raises(ValueError, match="new name"):
        releases.publish_release(spark, narrow_path, location, "one")
    assert releases.publish_release(spark, narrow_path, location, "two").report == {
        "release": "two",
        "previous": "one",
    }

    funnel, pairs = (
        pq.read_table(f"{location}/releases/one/{name}")
        for name in ("funnel", "product_pairs")
    )
    assert funnel["step_order"].to_pylist() == [0, 1, 2, 3] * (len(funnel) // 4)
    assert pairs["lift"].to_pylist() == sorted(pairs["lift"].to_pylist(), reverse=True)


@pytest.mark.parametrize("partition_by", [[], ["event_date"]], ids=["plain", "by_date"])
def test_retention_counts_rows_exactly_once_after_failure(
    spark, awkward_shop, tmp_path, monkeypatch, partition_by
):
    events_path = str(tmp_path / "events")
    totals_path = str(tmp_path / "totals")
    events_df = EVENTS.read(spark, awkward_shop).select("*", event_date())
    replace_table(
        events_df.select(*schemas.EVENTS.names, *partition_by),
        events_path,
        partition_by,
    )

    def write_totals_then_fail(df, table):
        replace_table(df, table)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(retention, "replace_table", write_totals_then_fail)
        retention.expire_events(spark, events_path, totals_path, RETENTION_RUNS[0])
    for _ in range(2):
        result = retention.expire_events(
            spark, events_path, totals_path, RETENTION_RUNS[1]
        )
        assert_matches_sql(result.table, awkward_shop, RETAINED_EVENTS)
    assert result.report == {"rows_expired": 0}
    retained_sql = "SELECT * FROM raw_events WHERE event_timestamp IS NULL OR event_timestamp >= '2025-03-08'"
    assert_matches_sql(
        spark.read.parquet(events_path).drop("event_date"), awkward_shop, retained_sql
    )


def test_lateness_matches_reference_implementation(spark, on_every_shop):
    def check(data_dir):
        lines = event_times(LINES.read(spark, data_dir)).collect()
        arrivals_by_event = defaultdict(list)
        for event_id, event_time, received_at in lines:
            watermark = max(
                (other[1] for other in lines if other[2] < received_at),
                default=event_time,
            )
            arrivals_by_event[event_id].append(
                (received_at, received_at - event_time, watermark - event_time)
            )
        expected, events = [], arrivals_by_event.values()
        for minutes in HORIZON_MINUTES:
            horizon = timedelta(minutes=minutes)
            delayed, lagging = (
                sum(line[i] > horizon for arrivals in events for line in arrivals)
                for i in (1, 2)
            )
            dropped_events = sum(
                all(lag > horizon for _, _, lag in arrivals) for arrivals in events
            )
            missed_duplicates = sum(
                line[0] - min(arrivals)[0] > horizon
                for arrivals in events
                for line in arrivals
            )
            expected.append(
                (
                    minutes,
                    len(lines),
                    delayed,
                    lagging,
                    dropped_events,
                    missed_duplicates,
                )
            )
        assert_rows(event_lateness(spark, data_dir), expected)

    on_every_shop(check)


def test_lateness_requires_only_id_and_timestamp_and_is_not_rounded(spark):
    def make_payload(**fields):
        return json.dumps(
            {"event_id": "a", "event_timestamp": "2025-03-09T02:00:00", **fields}
        )

    # Synthetic payloads with deliberate errors. Only the first two should be counted.
    payloads = [
        make_payload(user_id="seven"),
        make_payload(event_timestamp="2025-03-09T01:59:59.999999"),
        make_payload(event_id=""),
    ]
    payloads += [
        make_payload(event_id=7),
        make_payload(event_timestamp="2025-02-30T00:00:00"),
        make_payload() + "x",
        None,
    ]
    rows = [
        (line_id, "relay", at("2025-03-09T02:01:00"), payload)
        for line_id, payload in enumerate(payloads)
    ]
    actual_df = lateness_by_horizon(
        create_local_table(spark, rows, schemas.LINES), [2, 1]
    )
    assert_rows(actual_df, [(1, 2, 1, 0, 0, 0), (2, 2, 0, 0, 0, 0)])


def test_forecast_includes_all_known_products(spark, on_every_shop):
    expected_sql = """
        SELECT product_id, count(*) FILTER (bought AND age BETWEEN -6 AND 0),
            count(*) FILTER (bought AND age BETWEEN 1 AND 28) / 4
        FROM (SELECT DISTINCT *, event_type = 'purchase' AS bought, DATE '2025-03-31' - event_timestamp::DATE AS age
              FROM raw_events)
        WHERE event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL
        GROUP BY product_id HAVING max(age) > 0"""

    def check(data_dir):
        rows = demand_forecast(spark, data_dir).collect()
        assert_rows([row[:3] for row in rows], sql_rows(data_dir, expected_sql))
        assert all(0 <= row.forecast_purchases < math.inf for row in rows)

    on_every_shop(check)


def test_forecast_outperforms_baseline_without_data_leakage(spark, large_shop):
    events_df = EVENTS.read(spark, large_shop)
    rows = forecast_demand(events_df, HELD_OUT_FROM).collect()
    baseline_msle, forecast_msle = (
        fmean((math.log1p(r[i]) - math.log1p(r[1])) ** 2 for r in rows) for i in (2, 3)
    )
    assert forecast_msle < 0.95 * baseline_msle
    no_holdout_df = forecast_demand(
        events_df.filter(f"event_timestamp < '{HELD_OUT_FROM}'"), HELD_OUT_FROM
    )
    assert_rows(
        no_holdout_df.drop("actual_purchases"),
        [(row[0], *row[2:]) for row in rows],
        tolerance=1e-6,
    )
