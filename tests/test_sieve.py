"""Test that joins and deduplication using a Bloom filter are exact, even when the filter is saturated."""

import pytest

from clickloom.operators import sieve
from clickloom.sources.tables import is_partitioned_for_write
from tests.comparing import assert_rows


@pytest.mark.parametrize("words", [1, 2**20], ids=["overfull", "roomy"])
def test_bloom_filter_operations_match_native_spark(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_MAX_WORDS", words)
    df = spark.range(1000).selectExpr(
        "nullif(id % 2, 0) AS detail", "string(nullif(id % 700, 3)) AS key"
    )
    assert_rows(sieve.distinct_rows(df), df.distinct())
    for count in (0, 400):
        keys_df = spark.range(count).selectExpr(
            "string(nullif(id % 300 * 3, 3)) AS key"
        )
        for how, join in (
            ("semi", sieve.BloomFilter(keys_df).semi_join),
            ("anti", sieve.BloomFilter(keys_df).anti_join),
        ):
            assert_rows(join(df), df.join(keys_df, "key", how).select(*df.columns))


def test_is_partitioned_for_write_rejects_layout_that_creates_small_files(spark):
    df = spark.range(0, 800, numPartitions=8)
    assert is_partitioned_for_write(df.selectExpr("id DIV 40 AS day"), ["day"])
    assert not is_partitioned_for_write(df.selectExpr("id % 20 AS day"), ["day"])
