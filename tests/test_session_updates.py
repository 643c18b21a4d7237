"""Test that incremental session updates shuffle changed events rather than the full history."""

from clickloom import schemas
from clickloom.ingest import store
from clickloom.sessions.jobs import update_sessions
from clickloom.sources.shop import DELIVERIES, EVENTS
from tests.comparing import assert_rows
from tests.made_up import at, event, write_shop
from tests.shuffling import measure_writes, shuffled_rows


def test_initial_load_and_change_detection_shuffle_few_rows(
    spark, tmp_path, monkeypatch
):
    rows = [event(f"e{n}", n % 5, "2025-03-01T10:00:00") for n in range(5000)]
    corrected_event = event("e7", 9, "2025-03-02T10:00:00")
    shop = write_shop(
        tmp_path,
        raw_events=rows + rows[:10],
        late_events=[(1, at("2025-04-01"), *corrected_event)],
    )
    shuffle_row_counts = measure_writes(monkeypatch, store, shuffled_rows)
    event_store = store.DatedEventStore(spark, EVENTS.path(shop), f"{tmp_path}/stored")
    assert_rows(event_store.events(), rows)
    changes_df = event_store.changed_events(
        0, event_store.merge(DELIVERIES.read(spark, shop))
    )
    assert_rows(
        changes_df.select(*schemas.EVENTS.names, "sign"),
        [(*rows[7], -1), (*corrected_event, 1)],
    )
    assert 0 < sum(shuffle_row_counts) < 500
    assert 0 < shuffled_rows(changes_df) < 500


def test_reprocessing_day_counts_events_around_midnight_once(spark, tmp_path):
    """A six-minute timeout produces seven-minute slots, which do not divide a day evenly."""
    rows = [event(f"a{day}", day, f"2025-03-0{day}T23:59:30") for day in (1, 2)]
    rows += [event(f"b{day}", day, f"2025-03-0{day + 1}T00:00:10") for day in (1, 2)]
    late_events = [
        (day, at("2025-04-01"), *event(f"c{day}", day, f"2025-03-0{day + 1}T00:00:20"))
        for day in (1, 2)
    ]
    shop = write_shop(tmp_path, raw_events=rows, late_events=late_events)
    sessions_df = update_sessions(
        spark, EVENTS.path(shop), DELIVERIES.path(shop), f"{tmp_path}/stored", 6
    ).table
    assert_rows(
        sessions_df.select("session_id", "total_events"), [("1-1", 3), ("2-1", 3)]
    )
