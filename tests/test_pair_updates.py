"""Test that product pair updates avoid shuffling unchanged counts and category strings."""

import pyarrow.parquet as pq
import pytest

from clickloom.affinity import jobs, lift
from clickloom.affinity.duckdb_sql import UPDATED_PRODUCT_LIFT
from clickloom.schemas import schema_of
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.shop import DELIVERIES, EVENTS
from clickloom.sources.tables import create_local_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import at, event, write_shop
from tests.shuffling import measure_writes, shuffled_bytes, shuffled_rows


def test_unchanged_counts_skip_shuffle(spark, tmp_path):
    schema = schema_of(key="long", count="long")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], counters=True)
    table.overwrite(spark.range(5000).selectExpr("nullif(id, 0) AS key", "1L AS count"))
    table.add_counts(create_local_table(spark, [(None, 2), (1, -1), (-1, 4)], schema))
    assert_rows(
        table.read(sieve=True),
        [(None, 3), (-1, 4), *((key, 1) for key in range(2, 5000))],
    )
    assert 0 < shuffled_rows(table.read(sieve=True)) < 500


@pytest.mark.parametrize(
    "numbered", [True, False], ids=["few_categories", "many_categories"]
)
def test_only_low_cardinality_categories_are_dictionary_encoded_for_shuffle(
    spark, tmp_path, monkeypatch, numbered
):
    if not numbered:
        monkeypatch.setattr(lift, "_NUMBERED_CATEGORIES", 1)
    rows = [
        event(
            f"e{n}", 1, "2025-03-01T10:00:00", "purchase", n, "x" * 2000 if n else None
        )
        for n in range(40)
    ]
    rows += [
        event(f"f{n}", 2, "2025-03-01T10:00:00", "purchase", n, "Tea") for n in range(3)
    ]
    corrected_event = event("e7", 1, "2025-03-01T10:00:00", "purchase", 7, "Cups")
    shop = write_shop(
        tmp_path, raw_events=rows, late_events=[(1, at("2025-04-01"), *corrected_event)]
    )
    shuffle_sizes = measure_writes(monkeypatch, jobs, shuffled_bytes)
    state_path = f"{tmp_path}/state"
    output_path = f"{tmp_path}/pairs"
    pairs_df = jobs.update_product_pairs(
        spark, EVENTS.path(shop), DELIVERIES.path(shop), state_path, output_path
    ).table
    assert_matches_sql(pairs_df, shop, UPDATED_PRODUCT_LIFT)
    lifts = pq.read_table(output_path)["lift"].to_pylist()
    assert lifts == sorted(lifts, reverse=True)
    assert (sum(shuffle_sizes) < 2000 * len(lifts)) == numbered
