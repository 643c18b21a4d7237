"""Schemas of the shop's input tables, and helpers for schema validation and casting."""

from collections.abc import Callable
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    StructType,
)


def schema_of(*bases: StructType, **columns: str) -> StructType:
    """Build a schema from the fields of `bases`, followed by nullable `name="type"` columns."""
    schema = StructType([field for base in bases for field in base])
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


EVENTS = schema_of(
    event_id="string",
    user_id="long",
    event_timestamp="timestamp_ntz",
    event_type="string",
    product_id="long",
    category="string",
    device="string",
    traffic_source="string",
    revenue="decimal(10,2)",
)
LISTING = schema_of(product_name="string", category="string", price="decimal(8,2)")
PRODUCTS = schema_of(schema_of(product_id="long"), LISTING)
PRODUCT_CHANGES = schema_of(
    schema_of(
        change_id="long",
        product_id="long",
        changed_at="timestamp_ntz",
        change_type="string",
    ),
    LISTING,
)
DELIVERIES = schema_of(
    schema_of(delivery_id="long", received_at="timestamp_ntz"), EVENTS
)
HITS = schema_of(
    hit_id="long",
    user_id="long",
    event_timestamp="timestamp_ntz",
    event_type="string",
    product_id_raw="long",
    device="string",
    traffic_source="string",
    price_factor="decimal(3,2)",
)
LINES = schema_of(
    line_id="long", file_name="string", received_at="timestamp_ntz", payload="string"
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_schema(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    is_compatible: Callable[[DataType, DataType], bool] = eq,
) -> DataFrame:
    """Validate `df` against `schema` and select those columns. Raises one `SchemaError` listing all mismatches."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not is_compatible(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"Unexpected columns in {table_name}: {'; '.join(errors)}")
    return df.selectExpr(*schema.names)


def widen_to(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` as in `require_schema`, allowing lossless type widening, and cast it to `schema`."""
    return cast_to(require_schema(df, schema, table_name, _is_lossless), schema)


def _is_lossless(actual: DataType, wanted: DataType) -> bool:
    if isinstance(actual, DecimalType):
        target = DecimalType(18, 0) if wanted == LongType() else wanted
        integer_digits = actual.precision - actual.scale
        return (
            isinstance(target, DecimalType)
            and actual.scale <= target.scale <= target.precision - integer_digits
        )
    return actual in (wanted, NullType()) or (
        isinstance(actual, IntegralType) and wanted == LongType()
    )


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` from `df` in schema order, casting each to its declared type."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )
