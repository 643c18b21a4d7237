"""Test shuffle volume when building and comparing releases."""

from clickloom.affinity.lift import product_lift
from clickloom.plans import queries
from clickloom.plans.duckdb_sql import RELEASE_CHANGES
from tests.comparing import assert_matches_sql
from tests.made_up import at, event, events_frame, write_shop
from tests.shuffling import measure_writes, shuffled_bytes, shuffled_rows

BASKET_EVENTS = [
    event(f"p{n}", 1, "2025-03-01T10:00:00", "purchase", n, "x" * 2000 if n else None)
    for n in range(40)
]
PAIR_COUNT = 40 * 39 // 2


def test_product_lift_shuffles_pairs_once(spark):
    assert (
        PAIR_COUNT
        <= shuffled_rows(product_lift(events_frame(spark, BASKET_EVENTS)))
        < 2 * PAIR_COUNT
    )


def test_release_avoids_shuffling_unchanged_events_and_category_strings(
    spark, tmp_path, monkeypatch
):
    views = [event(f"e{n}", n % 5, "2025-03-01T10:00:00") for n in range(5000)]
    corrected_event = event("p7", 2, "2025-03-02T10:00:00", "purchase", 7, "Cups")
    shop = write_shop(
        tmp_path,
        raw_events=BASKET_EVENTS + views + views[:10],
        late_events=[(1, at("2025-04-01"), *corrected_event)],
    )
    shuffle_row_counts = measure_writes(monkeypatch, queries, shuffled_rows)
    changes_df = queries.release_changes(spark, shop)
    assert_matches_sql(changes_df, shop, RELEASE_CHANGES)
    assert 0 < sum(shuffle_row_counts) < 500
    assert 0 < shuffled_bytes(changes_df) < 2000 * PAIR_COUNT
