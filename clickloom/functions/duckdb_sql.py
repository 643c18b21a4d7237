"""SQL fragments shared by the `duckdb_sql` modules.

Those modules provide a simple, unoptimized DuckDB reference implementation of each query, over views named after
the tables in a shop's data directory. They document query semantics, and tests compare Spark's results against them.
"""

STEP_TABLE = """(VALUES (0, 'page_view'), (1, 'product_view'), (2, 'add_to_cart'), (3, 'purchase'))
    AS steps(step_order, step)"""
IS_STEP = "event_type IN ('page_view', 'product_view', 'add_to_cart', 'purchase')"
IS_PRODUCT_EVENT = "event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM raw_events)"
HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND event_timestamp IS NOT NULL"


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for an integer ratio rounded half away from zero, or null if the denominator is zero."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**digits
    return f"(sign({num}) * ((2 * {scale} * abs({num}) + {denom}) // (2 * {denom})))::DOUBLE / {scale}"


def count_event_type(event_type: str) -> str:
    """Build a SQL aggregate that counts rows of the given event type."""
    return f"count(*) FILTER (event_type = '{event_type}')"


def money_or_zero(total: str) -> str:
    """Build SQL that casts a monetary total to decimal(20,2), replacing null with 0."""
    return f"coalesce({total}, 0)::DECIMAL(20, 2)"
