"""Test building, loading, curating and merging events."""

import json
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from clickloom import schemas
from clickloom.ingest import duckdb_sql, jobs, queries
from clickloom.ingest.lines import parse_lines
from clickloom.ingest.quality import curate_events
from clickloom.sources.shop import EVENTS, HITS, LINES, PRODUCTS
from clickloom.sources.tables import create_local_table
from clickloom.streaming.queries import line_audit
from examples import demo_shop as demo
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.made_up import at, read_rows, write_rows

RECEIVED_AT = at("2025-03-01T00:00:00")

# Synthetic test payloads, most of them deliberately corrupted.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"event_id":"a"}]',
    '{"event_id":"a"',
    '{"event_id":"a",}',
    '{"event_id":"a"} trailing',
    '{"event_id":"a"},{"event_id":"b"}',
    '{"event_id":"a"}{"event_id":"b"}',
    '{"event_id":"a"}]',
    '{"event_id":"a"}],"x":[1',
    '{"event_id":"a"}],"values":[{"event_id":"b"}',
    '{"event_id":"a"}],"seal":"1"}',
    '{"event_id":"a"},"x":1',
    "{'event_id':'a'}",
    '{event_id:"a"}',
    '{"event_id":"a","revenue":NaN}',
    '{"event_id":"a","user_id":007}',
    '{"event_id":"a","note":"raw\ttab"}',
    '{"event_id":"a","note":"\\q"}',
    '{"event_id":"a"/* note */}',
    '{"event_id":"a","x":1,"\\u0078":2}',
    '{"event_id":"a","user_id":"bad","user_id":1}',
    '﻿{"event_id":"a"}',
]
INVALID_VALUES = {
    "user_id": [
        '"1"',
        "1.0",
        "1e2",
        "9223372036854775808",
        "-9223372036854775809",
        "true",
        "[1]",
    ],
    "product_id": ["17.5", '""', "{}"],
    "revenue": [
        '"1.50"',
        "1.005",
        "100000000",
        "1e8",
        "1e-3",
        "1e999",
        "1e-999",
        "false",
        "1." + "0" * 45 + "1",
    ],
    "device": [
        "1",
        "true",
        '["a"]',
        '{"a":1}',
        '{"a":1,"a":2}',
        '[{"b":{"a":1,"a":2}}]',
        "1.5",
    ],
    "event_timestamp": [
        "1741000000",
        '"2025-03-01"',
        '"2025-03-01 10:00:00"',
        '"2025-02-30T10:00:00"',
        '"2025-03-01T24:00:00"',
        '"2025-03-01T10:00:60"',
        '"2025-03-01T10:00:00Z"',
        '"2025-03-01T10:00:00."',
        '"2025-03-01T10:00:00.1234567"',
        '"2025-03-01T10:00:00\\n"',
        '"0000-01-01T00:00:00"',
    ],
}
VALID_VALUES = {
    "user_id": {
        "-9223372036854775808": -(2**63),
        "9223372036854775807": 2**63 - 1,
        "-0": 0,
        "null": None,
    },
    "revenue": {
        text: Decimal(text)
        for text in [
            "7",
            "100.0",
            "-99999999.99",
            "1.500",
            "1e2",
            "125E-2",
            "0e-9",
            "2." + "0" * 45,
        ]
    },
    "device": {
        '" a\\"\\n\\u00e9\\ud83c\\udf75 "': ' a"\né\U0001f375 ',
        '""': "",
        '"null"': "null",
        '"12"': "12",
    },
    "event_timestamp": {'"2025-03-09T02:30:00.5"': at("2025-03-09T02:30:00.5")},
}


def parse_payloads(spark, payloads):
    lines_df = create_local_table(
        spark,
        [(n, "relay", RECEIVED_AT, payload) for n, payload in enumerate(payloads)],
        schemas.LINES,
    )
    return dict(zip(payloads, sorted(parse_lines(lines_df).collect())))


def make_payload_with_field(name, value):
    return f' {{"extra": {{"revenue": 1e-7, "n": "-1", "n": 2}}, "{name}": {value}, "event_id": "a"}}\r\n'


def test_parse_lines_assigns_first_matching_status(spark):
    expected = dict.fromkeys(MALFORMED_PAYLOADS, "malformed")
    expected |= {
        make_payload_with_field(name, value): "bad_value"
        for name, values in INVALID_VALUES.items()
        for value in values
    }
    expected |= dict.fromkeys(['{"event_id":5}', '{"user_id":"guest"}'], "bad_value")
    expected |= dict.fromkeys(
        ["{}", '{"event_id":null}', '{"event_id":""}', '{"EVENT_ID":"a"}'], "missing_id"
    )
    expected |= dict.fromkeys(
        [
            '{"event_id":" "}',
            '{"\\u0065vent_id":"a"}',
            '{"event_id":"a","User_id":"x","failed":1}',
        ],
        "ok",
    )
    assert {
        payload: row.status
        for payload, row in parse_payloads(spark, list(expected)).items()
    } == expected


def test_valid_values_are_decoded_unchanged(spark):
    cases = {
        make_payload_with_field(name, text): (name, value)
        for name, values in VALID_VALUES.items()
        for text, value in values.items()
    }
    for payload, row in parse_payloads(spark, list(cases)).items():
        name, value = cases[payload]
        assert (row.status, row[name]) == ("ok", value), payload


def test_batch_load_and_streaming_audit_reconcile_with_input_lines(
    spark, on_every_shop
):
    def check(data_dir):
        lines = {line[0]: line for line in read_rows(LINES.path(data_dir))}
        load_results = sorted(queries.loaded_lines(spark, data_dir).collect())
        assert [row.line_id for row in load_results] == sorted(lines)
        seen_event_ids = set()
        for row in (row for row in load_results if row.status in ("ok", "duplicate")):
            payload = json.loads(lines[row.line_id][3], parse_float=Decimal)
            payload["event_timestamp"] = at(payload.get("event_timestamp"))
            is_first = payload["event_id"] not in seen_event_ids
            assert row[1:] == (
                "ok" if is_first else "duplicate",
                *(
                    payload.get(name) if is_first else None
                    for name in schemas.EVENTS.names
                ),
            )
            seen_event_ids.add(payload["event_id"])
        audit_counts = Counter(
            (lines[row.line_id][1], row.status.replace("duplicate", "ok"))
            for row in load_results
        )
        assert_rows(
            line_audit(spark, data_dir),
            [(*key, count) for key, count in audit_counts.items()],
        )

    on_every_shop(check)


def test_load_lines_deduplicates_events_and_is_idempotent(spark, tmp_path):
    payload_template = '{"event_id":"a","event_timestamp":"2025-03-0%dT10:00:00"}'
    payloads = [payload_template % 1, payload_template % 2, '{"event_id":"b"}', "{"]
    source = write_rows(
        tmp_path / "lines.parquet",
        [(n, "relay", RECEIVED_AT, p) for n, p in enumerate(payloads)],
        schemas.LINES,
    )
    for _ in range(2):
        jobs.load_lines(spark, source, f"{tmp_path}/events", f"{tmp_path}/quarantine")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/events").selectExpr(
            "event_id", "string(event_date)"
        ),
        [("a", "2025-03-01"), ("b", None)],
    )
    assert (tmp_path / "events" / "event_date=2025-03-01").is_dir()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(3, "relay", RECEIVED_AT, "{", "malformed")],
    )


def test_built_events_have_name_based_uuids(spark, on_every_shop):
    def check(data_dir):
        events_df = queries.built_events(spark, data_dir)
        assert_matches_sql(
            events_df.drop("event_id"), data_dir, duckdb_sql.ENRICHED_HITS
        )
        assert all(
            row.event_id == str(uuid.uuid3(uuid.NAMESPACE_OID, str(row.hit_id)))
            for row in events_df.collect()
        )

    on_every_shop(check)


def test_build_events_overwrites_catalog_tables_on_rerun(spark, small_shop):
    initial_tables = {table.name for table in spark.catalog.listTables()}
    for _ in range(2):
        result = jobs.build_events(
            spark,
            HITS.path(small_shop),
            PRODUCTS.path(small_shop),
            "built_events",
            "built_products",
        )
    profile_sql = duckdb_sql.EVENT_PROFILE.replace(
        "raw_events", f"({duckdb_sql.ENRICHED_HITS})"
    )
    assert [tuple(result.report.values())] == sql_rows(small_shop, profile_sql)
    assert_rows(spark.table("built_products"), read_rows(PRODUCTS.path(small_shop)))
    assert {table.name for table in spark.catalog.listTables()} - initial_tables == {
        "built_events",
        "built_products",
    }


def test_curate_events_is_idempotent(spark, awkward_shop):
    products_df = PRODUCTS.read(spark, awkward_shop)
    curated_df = curate_events(EVENTS.read(spark, awkward_shop), products_df)
    assert_rows(curate_events(curated_df, products_df), curated_df)


def test_quality_report_raises_on_schema_mismatch(spark, small_shop, tmp_path):
    with pytest.raises(schemas.SchemaError, match="event_id is missing"):
        jobs.report_quality(
            spark,
            HITS.path(small_shop),
            PRODUCTS.path(small_shop),
            f"{tmp_path}/report",
        )


def test_demo_data_has_expected_distribution_and_is_partition_independent(
    spark, tmp_path
):
    report = demo.build_demo_shop(spark, str(tmp_path), until=RECEIVED_AT).report
    assert report["total_events"] == pytest.approx(51_000, rel=0.02)
    assert report["unique_products"] == 200
    shares = [
        report[name] / report["total_events"]
        for name in ("page_views", "product_views", "add_to_carts", "purchases")
    ]
    assert shares == pytest.approx([0.4, 0.3, 0.2, 0.1], abs=0.01)
    bursts_df = demo.generate_bursts(spark, RECEIVED_AT, bursts=50)
    assert_rows(
        demo.generate_hits(bursts_df), demo.generate_hits(bursts_df.repartition(7))
    )
