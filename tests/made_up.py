"""Synthetic input data for tests."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom import schemas
from clickloom.sources import shop
from clickloom.sources.tables import create_local_table

USERS = [-(2**63), -7, 0, 2**63 - 1, *range(100, 160)]
HOT_USER = 1
PRODUCT_IDS = [-5, 0, 5_000_000_000_001, *range(10, 43)]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CATEGORIES = [None, "", "Tea", "tea", "Tea ", "Thé", "Thé", "～", "\U0001f375"]
DEVICES = [None, "", "phone", "phone", " Phone ", "laptop", "İPAD\t"]
SOURCES = [
    None,
    "",
    "mail",
    "mail",
    "ads",
    "none",
    "start",
    "https://ads.example/" + "x" * 2000,
]
TYPES = ["page_view", "product_view", "add_to_cart", "purchase"] * 5 + [
    None,
    "",
    "Purchase",
    " page_view",
    "visit",
]
AMOUNTS = [
    None,
    "0.00",
    "-12.50",
    "0.01",
    "19.99",
    "59.77",
    "59.78",
    "149.50",
    "99999999.99",
]
# Timestamps near a DST gap, midnight, week boundaries, the backtest dates and the Unix epoch.
STARTS = [
    "2025-02-24T00:00:00",
    "2025-03-02T23:45:00",
    "2025-03-09T01:40:00.5",
    "2025-03-09T23:59:59.999999",
    "2025-03-16T01:40:00.5",
    "2025-03-20T12:00:59",
    "2025-03-26T08:00:00",
    "2025-03-30T23:30:00",
    "2025-04-06T23:29:00",
    "1969-12-31T23:29:30.25",
]
PAUSES = [0, 0, 0.000001, 0.4, 1, 20, 59.9, 61, 599, 1799, 1800, 1801, 1859, 1860, 3600]


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def to_decimal(text):
    return None if text is None else Decimal(text)


def event(
    event_id,
    user_id,
    timestamp,
    event_type="page_view",
    product_id=None,
    category=None,
    device="pc",
    source="mail",
    revenue="0",
):
    return (
        event_id,
        user_id,
        at(timestamp),
        event_type,
        product_id,
        category,
        device,
        source,
        to_decimal(revenue),
    )


def events_frame(spark, rows):
    return create_local_table(spark, rows, schemas.EVENTS)


def write_rows(path, rows, schema) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    return str(path)


def read_rows(path) -> list[tuple]:
    return [tuple(record.values()) for record in pq.read_table(path).to_pylist()]


def corrupt_parquet_files(base_dir: Path, pattern: str) -> None:
    """Deliberately corrupt the Parquet files in matching directories so that any job reading them fails."""
    files = list(base_dir.glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def write_shop(data_dir, **rows_by_table) -> str:
    for table in shop.TABLES:
        write_rows(
            table.path(data_dir), rows_by_table.get(table.name, []), table.schema
        )
    return str(data_dir)


def generate_edge_case_tables(seed=1) -> dict[str, list[tuple]]:
    """Generate small shop tables with nulls, ties, duplicates, extreme values and skew (one user has a third of the events)."""
    rng = random.Random(seed)
    events = _generate_edge_case_events(rng)
    received_at = at("2025-04-12T00:00:00")
    product_attributes = [
        (name, category, to_decimal(price))
        for name in (None, 'a "b"\n')
        for category in (None, "Tea")
        for price in (None, "0.00", "19.99", "999999.99")
    ]
    change_times = [event[2] for event in rng.sample(events, 12) if event[2]]
    changes = [
        (
            change_id,
            rng.choice(PRODUCT_IDS[:12] + [99]),
            rng.choice(change_times),
            rng.choice(["upsert"] * 4 + ["delete", "DELETE"]),
            *rng.choice(product_attributes[:5]),
        )
        for change_id in range(160)
    ]
    return {
        "raw_events": rng.sample(
            raw_events := events + rng.choices(events, k=80) + events[:1] * 60,
            len(raw_events),
        ),
        "products": [
            (product_id, *rng.choice(product_attributes))
            for product_id in PRODUCT_IDS[2:] + [77]
        ],
        "product_changes": changes + changes[:9],
        "late_events": [
            (i, received_at, *row)
            for i, row in enumerate(_generate_corrections(rng, events))
        ],
        "tracker_hits": [
            (
                i - 5,
                *row[1:5],
                *row[6:8],
                to_decimal(rng.choice([None, "1.00", "1.50", "2.99", "-9.99"])),
            )
            for i, row in enumerate(events[::3])
        ],
        "event_lines": [
            (
                i,
                f"relay{i % 3}",
                received_at,
                rng.choice([json.dumps({"event_id": row[0]})] * 3 + ["{", None, "{}"]),
            )
            for i, row in enumerate(rng.choices(events[:40], k=60))
        ],
    }


def _generate_edge_case_events(rng):
    rows = []
    for burst in range(240):
        user_id = HOT_USER if burst % 3 == 0 else rng.choice([*USERS, None, None])
        preferred_products = PRODUCT_IDS[(user_id or 0) % 6 * 6 :][:6]
        current_time = at(rng.choice(STARTS))
        for _ in range(rng.choice([1, 2, 5, 9, 14])):
            current_time += timedelta(
                seconds=rng.choice(PAUSES[: rng.choice([5, 8, len(PAUSES)])])
            )
            product_id = rng.choice(
                [*preferred_products * 3, None, rng.choice(PRODUCT_IDS)]
            )
            category = (
                rng.choice(CATEGORIES)
                if rng.random() < 0.2
                else CATEGORIES[(product_id or 0) % len(CATEGORIES)]
            )
            details = (
                rng.choice(DEVICES),
                rng.choice(SOURCES),
                to_decimal(rng.choice(AMOUNTS)),
            )
            timestamp = None if rng.random() < 0.05 else current_time
            rows.append(
                (
                    f"{rng.getrandbits(40):x}",
                    user_id,
                    timestamp,
                    rng.choice(TYPES),
                    product_id,
                    category,
                    *details,
                )
            )
    return rows + [event(f"untimed{i}", 999, None, "purchase") for i in range(3)]


def _generate_corrections(rng, events):
    for _ in range(150):
        row = list(rng.choice(events[:300]))
        source_row = rng.choice(events)
        field_index = rng.randrange(len(row) + 2)
        if field_index == 0:
            row[0] += "-new"
        elif field_index < len(row):
            row[field_index] = rng.choice(
                [source_row[field_index], source_row[field_index], None]
            )
        yield row
