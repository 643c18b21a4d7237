"""Strict parsing of JSON event lines, with built-in expressions only.

Spark's JSON reader is lenient: it coerces numbers to strings, truncates long decimals and ignores content after the
first value. Fields are therefore read as variants, which preserve their JSON type, and validated individually.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField

from clickloom.schemas import EVENTS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
# Captures the text up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `lines` and add a `status`. Lines with status `ok` have the event columns in place of their payload.

    `malformed`: the payload is not exactly one standard JSON object, or has a duplicate top-level key. Spark's JSON
    parser also treats nesting beyond about 1,000 levels as malformed.
    `bad_value`: an event field has the wrong JSON type, or cannot be cast losslessly to its column type.
    `missing_id`: the event id is absent, null or empty. Unknown fields are ignored.
    """
    typed = _parse_json_objects(lines, EVENTS.names).withColumns(
        {field.name: _cast_field(field) for field in EVENTS}
    )
    bad_value_conditions = (
        f"({name} IS NULL AND array_contains(_names, '{name}') AND NOT is_variant_null(_json.{name}))"
        for name in EVENTS.names
    )
    status = f"""CASE WHEN _well_formed IS NOT TRUE THEN 'malformed'
                      WHEN {" OR ".join(bad_value_conditions)} THEN 'bad_value'
                      WHEN coalesce(event_id, '') = '' THEN 'missing_id'
                      ELSE 'ok' END"""
    return typed.withColumn("status", F.expr(status)).selectExpr(
        "line_id",
        "file_name",
        "received_at",
        "status",
        "IF(status = 'ok', NULL, payload) AS payload",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in EVENTS.names),
    )


def event_times(lines: DataFrame) -> DataFrame:
    """Return `event_id`, `event_timestamp` and `received_at` for well-formed lines with an id and a timestamp.

    Other fields are not validated.
    """
    names = ("event_id", "event_timestamp")
    typed = _parse_json_objects(lines, names).withColumns(
        {name: _cast_field(EVENTS[name]) for name in names}
    )
    is_valid = "_well_formed AND event_id != '' AND event_timestamp IS NOT NULL"
    # Filter with a generator, because predicate pushdown would make a plain filter parse the JSON again.
    return typed.selectExpr(
        f"inline(IF({is_valid}, array(struct(event_id, event_timestamp)), NULL))",
        "received_at",
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Return the event columns and `line_id` of every valid line."""
    return parsed.filter("status = 'ok'").select(*EVENTS.names, "line_id")


def deduplicate_valid_events(parsed: DataFrame) -> DataFrame:
    """Deduplicate `valid_events` by event id, keeping the row with the lowest `line_id`."""
    first_record = F.expr(
        f"min_by(struct({', '.join(EVENTS.names[1:])}, line_id), line_id) AS first"
    )
    return (
        valid_events(parsed)
        .groupBy("event_id")
        .agg(first_record)
        .select("event_id", "first.*")
    )


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the payload and metadata needed to repair and replay them."""
    return parsed.filter("status != 'ok'").selectExpr(
        "line_id", "file_name", "received_at", "payload", "status AS reason"
    )


def reconcile_lines(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Join each line's status to its event in `loaded`. Valid lines that were not loaded are marked `duplicate`."""
    status = "IF(status = 'ok' AND event_id IS NULL, 'duplicate', status) AS status"
    joined = parsed.select("line_id", "status").join(loaded, "line_id", "left")
    return joined.selectExpr("line_id", status, *EVENTS.names)


def _parse_json_objects(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    # Wrap the payload in an array, followed by a sentinel holding the payload's own hash, which the payload cannot
    # contain. The sentinel is the second element only if the payload is one JSON value with no trailing content.
    sentinel = "string(xxhash64(payload))"
    wrapped = F.expr(f"""concat('[', payload, ',{{"seal":"', {sentinel}, '"}}]')""")
    fields_ddl = ", ".join(f"{name}: VARIANT" for name in field_names)
    parsed = F.from_json(
        wrapped, f"ARRAY<STRUCT<{fields_ddl}, seal: STRING>>", _STRICT_JSON_OPTIONS
    )
    # That parse fails on valid JSON values that a variant cannot represent, so fall back to a syntax-only check.
    syntax_only = F.from_json(
        wrapped, "ARRAY<STRUCT<seal: STRING>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = F.coalesce(
        F.expr("get(_read, 1).seal"), F.get(syntax_only, 1)["seal"]
    ) == F.expr(sentinel)
    has_unique_keys = F.expr("array_size(_names) = array_size(array_distinct(_names))")
    return lines.withColumns(
        {"_read": parsed, "_names": F.json_object_keys("payload")}
    ).withColumns(
        {
            "_json": F.expr("get(_read, 0)"),
            "_well_formed": is_single_value & has_unique_keys,
        }
    )


def _cast_field(field: StructField) -> Column:
    """Cast a JSON field to its column type, returning null if its type or format is invalid."""
    value = f"_json.{field.name}"
    if isinstance(field.dataType, DecimalType):
        return _parse_exact_decimal(field.name, field.dataType)
    if isinstance(field.dataType, LongType):
        return F.expr(
            f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
        )
    # Only JSON strings can be cast to binary, and the cast is much faster than checking the variant's type.
    text = f"string(try_cast({value} AS BINARY))"
    if isinstance(field.dataType, StringType):
        return F.expr(text)
    return F.expr(
        f"try_cast(regexp_substr({text}, r'{_TIMESTAMP_PATTERN}') AS TIMESTAMP_NTZ)"
    )


def _parse_exact_decimal(name: str, target_type: DecimalType) -> Column:
    value = f"_json.{name}"
    column_type = target_type.simpleString()
    # A variant stores 1e2, or a number of over 38 digits, as a double. Validate these rare cases from the raw text.
    literal = f"""get_json_object(regexp_replace(payload, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"'), '$.{name}')"""
    fraction_length = f"length(regexp_extract({literal}, r'\\.(\\d+)'))"
    digits = f"regexp_replace({literal}, r'[-.]|[eE].*', '')"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    exponent = f"coalesce(try_cast(regexp_extract({literal}, '[eE](.+)') AS DOUBLE), 0)"
    fits_scale = f"{digits} RLIKE '^0+$' OR {fraction_length} - ({trailing_zeros}) - {exponent} <= {target_type.scale}"
    variant_type = f"schema_of_variant({value})"
    converted = f"try_cast({value} AS {column_type})"
    return F.expr(
        f"""CASE WHEN {variant_type} RLIKE '^(BIGINT|DECIMAL.[0-9]+,[0-{target_type.scale}].)$' THEN {converted}
                 WHEN {variant_type} = 'DOUBLE' THEN IF({fits_scale}, {converted}, NULL) END"""
    )
