"""Test that recomputing a daily funnel shuffles aggregated visits rather than raw events."""

from datetime import date

from clickloom.funnels.visits import daily_funnel
from clickloom.ingest.store import DatedEventStore
from clickloom.sources.shop import DELIVERIES, EVENTS
from tests.comparing import assert_rows
from tests.made_up import at, event, write_shop
from tests.shuffling import shuffled_rows


def test_events_without_redeliveries_are_aggregated_before_shuffle(spark, tmp_path):
    rows = [event(f"e{n}", n % 5, "2025-03-01T10:00:00") for n in range(5000)]
    rows.append(event("sale", 1, "2025-03-01T11:00:00", "purchase"))
    corrected_event = event("sale", 9, "2025-03-01T11:00:00", "add_to_cart")
    data_dir = write_shop(
        tmp_path, raw_events=rows, late_events=[(1, at("2025-04-01"), *corrected_event)]
    )
    store = DatedEventStore(spark, EVENTS.path(data_dir), f"{tmp_path}/stored")
    day = date(2025, 3, 1)
    funnel_df = daily_funnel(
        store.events_on({day}, store.merge(DELIVERIES.read(spark, data_dir)))
    )
    assert_rows(funnel_df, [(day, "mail", "pc", 6, 5, 0, 1, 0)])
    assert 0 < shuffled_rows(funnel_df) < 500
