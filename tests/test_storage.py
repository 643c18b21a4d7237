"""Test catalog tables, path-based tables, keyed tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from clickloom import schemas
from clickloom.plans.scratch import checkpoint_dir, materialize, short_lived_scratch
from clickloom.sources import files
from clickloom.sources.keyed import KeyedTable, read_keyed
from clickloom.sources.tables import (
    read_table,
    replace_table,
    require_disjoint_paths,
    create_local_table,
)
from tests.comparing import assert_rows

COUNTS_SCHEMA = schemas.schema_of(name="string", count="long")


@pytest.fixture
def counts(spark):
    return lambda *rows: create_local_table(spark, rows, COUNTS_SCHEMA)


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_replace_table_by_name_or_path_removes_stale_partitions(
    spark, counts, tmp_path
):
    for table in ("replaced_counts", str(tmp_path / "counts")):
        replace_table(counts(("a", 1), ("b", 2)), table, ["name"])
        assert_rows(replace_table(counts(("b", 3)), table, ["name"]), [("b", 3)])
        assert_rows(read_table(spark, table, COUNTS_SCHEMA), [("b", 3)])


def test_replace_catalog_table_recovers_from_partial_write(spark, counts):
    warehouse = Path(urlparse(spark.catalog.getDatabase("default").locationUri).path)
    (warehouse / "half_written" / "_temporary").mkdir(parents=True)
    for count in (1, 2):
        assert_rows(replace_table(counts(("a", count)), "half_written"), [("a", count)])


@pytest.mark.parametrize(
    "names",
    [
        ["notes.txt"],
        ["notes.txt", "q=1.txt"],
        ["q=1.txt"],
        ["_SUCCESS", "day=1/part-0", "day=1/notes.txt"],
    ],
)
def test_replace_table_does_not_overwrite_unrelated_files(counts, tmp_path, names):
    existing_files = [tmp_path / name for name in names]
    for file in existing_files:
        file.parent.mkdir(exist_ok=True)
        file.write_text("keep")
    for path in (tmp_path, existing_files[-1]):
        with pytest.raises(FileExistsError):
            replace_table(counts(), str(path))
    assert all(file.exists() for file in existing_files)


def test_failed_replace_preserves_existing_table(spark, counts, tmp_path):
    failing_df = spark.range(8).selectExpr(
        "string(id) AS name", "IF(id = 7, raise_error('lost'), id) AS count"
    )
    counts(("managed", 0)).write.saveAsTable("kept_counts")
    for table in ("kept_counts", str(tmp_path / "counts")):
        replace_table(counts(("a", 1)), table)
        with pytest.raises(PySparkException):
            replace_table(failing_df, table)
        assert_rows(read_table(spark, table), [("a", 1)])


def test_widen_to_allows_only_lossless_casts(spark):
    target_schema = schemas.schema_of(id="long", amount="decimal(10,2)")
    assert schemas.widen_to(
        spark.sql("SELECT 1 AS id, 2.5 AS amount, 0 AS x"), target_schema, "t"
    ).first() == (1, 2.5)
    for columns in (
        "1D AS id, 2.5 AS amount",
        "1 AS id, 2.555 AS amount",
        "1 AS id, 123456789.5 AS amount",
    ):
        with pytest.raises(schemas.SchemaError):
            schemas.widen_to(spark.sql(f"SELECT {columns}"), target_schema, "t")


def test_schema_error_lists_all_mismatches(counts):
    with pytest.raises(
        schemas.SchemaError, match="name is missing; count is string, not bigint"
    ):
        schemas.require_schema(
            counts().selectExpr("name AS count"), COUNTS_SCHEMA, "input"
        )


def test_outputs_may_not_overlap_inputs_or_each_other(spark):
    require_disjoint_paths(
        spark, ["/data/events", "shop.events"], ["/data/events_clean", "shop.sessions"]
    )
    for inputs, outputs in [
        (["/data/a"], ["file:/data/a/"]),
        (["/data/a"], ["/data"]),
        ([], ["shop.a", "SHOP.A"]),
    ]:
        with pytest.raises(ValueError, match="overlaps"):
            require_disjoint_paths(spark, inputs, outputs)


def test_upsert_replaces_all_rows_for_key_and_retains_old_versions(
    spark, counts, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, key=["name"])
    assert table.read().isEmpty()
    table.overwrite(counts(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        counts(("a", 6), (None, 7)), delete=counts(("b", 0), ("a", 0)), position=4
    )
    table.upsert(counts(("b", 8)), delete=counts((None, 0)), position=5)
    assert (table.version, table.position) == (3, 5)
    assert_rows(read_keyed(spark, str(tmp_path)), [("a", 6), ("b", 8), ("c", 5)])
    assert_rows(table.read(version=2), [("a", 6), (None, 7), ("c", 5)])
    assert_rows(table.changed_keys(since=2), [("b",), (None,)])


def test_failed_upsert_leaves_table_unchanged(spark, counts, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, key=["name"])
    table.overwrite(counts(("a", 1)), position=0)
    failing_df = spark.range(8).selectExpr(
        "string(id) AS name", "IF(id = 7, raise_error('lost'), id) AS count"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, position=1)
    assert table.position == 0
    table.upsert(counts(("b", 2)), position=1)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize(("stored", "kind"), [(0, "snapshot"), (50_000, "folded")])
def test_compaction_preserves_counters(spark, counts, tmp_path, stored, kind):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        key=["name"],
        counters=True,
        max_change_sets=2,
    )
    table.overwrite(
        spark.range(stored)
        .selectExpr("md5(string(id)) AS name", "-1L AS count")
        .union(counts(("gone", 2)))
    )
    for batch in range(4):
        table.add_counts(
            counts(("kept", 1), *([("gone", -1)] if batch < 2 else [])), position=batch
        )
    assert any(tmp_path.glob(f"*/{kind}_2_*"))
    assert table.position == 3
    assert_rows(
        table.read().groupBy("count").count(),
        [(4, 1), *([(-1, stored)] if stored else [])],
    )


def test_compaction_skips_large_old_change_sets_and_reads_tolerate_empty_version_pointer(
    spark, counts, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, key=["name"], max_change_sets=2
    )
    base_df = spark.range(50_000).selectExpr(
        "md5(string(id)) AS name", "0L AS count", "id"
    )
    table.overwrite(base_df)
    table.upsert(base_df.filter("id < 2000").selectExpr("name", "1L AS count"))
    for count in (2, 3):
        table.upsert(counts(("late", count)), position=count)
    assert {Path(file).parts[-3].lstrip("0") for file in table.read().inputFiles()} == {
        "1",
        "2",
        "5",
    }
    files.write_text(spark, f"{tmp_path}/_recent_version", "")
    assert (table.version, table.position) == (5, 3)
    assert_rows(table.read().groupBy("count").count(), [(0, 48_000), (1, 2000), (3, 1)])


def test_scratch_uses_checkpoint_dir_and_context_cleans_up_only_its_own_files(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.is_relative_to(urlparse(checkpoint_dir(spark)).path)
    assert outer_file.exists() and not inner_file.exists()
