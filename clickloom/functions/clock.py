"""Arithmetic on wall-clock (`timestamp_ntz`) values, independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` convert through the session time zone, which shifts times
that fall into a daylight-saving gap. Subtracting two `timestamp_ntz` values does not, so these functions
use offsets from a fixed origin. Arguments are column names or SQL expressions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earlier than any event, so offsets are never negative and integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _period_number_sql(timestamp: str, seconds: int) -> str:
    return f"(CAST({timestamp} - {_ORIGIN} AS BIGINT) DIV {seconds})"


def period_number(timestamp: str, minutes: int = 1) -> Column:
    """Return the index of the `minutes`-long time bucket that contains the timestamp."""
    return F.expr(_period_number_sql(timestamp, 60 * minutes))


def minute_start(minute_number: str) -> Column:
    """Convert a minute index from `period_number` to its start timestamp."""
    return F.expr(f"{_ORIGIN} + INTERVAL 1 MINUTE * ({minute_number})")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"{_ORIGIN} + INTERVAL 1 HOUR * {_period_number_sql(timestamp, 3600)}"
    )


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'week')")


def clock_minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1, and 10:00:00 to 10:00:59 is 0."""
    return F.expr(f"{_period_number_sql(end, 60)} - {_period_number_sql(start, 60)}")


def clock_seconds_between(start: str, end: str) -> Column:
    """Count the second boundaries crossed, i.e. the difference after truncating both timestamps to seconds."""
    return F.expr(f"{_period_number_sql(end, 1)} - {_period_number_sql(start, 1)}")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end` as a double, including fractional seconds."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal, which allows Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")
