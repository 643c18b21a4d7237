"""Event constants, expressions and filters shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conversion funnel event types in step order, mapped to their count column names.
STEP_COUNTS = {
    "page_view": "page_views",
    "product_view": "product_views",
    "add_to_cart": "add_to_carts",
    "purchase": "purchases",
}
STEPS = tuple(STEP_COUNTS)
PRODUCT_STEPS = STEPS[1:]
SEGMENT = ("traffic_source", "device")


def event_date() -> Column:
    """Return the event's calendar date, aliased as `event_date`."""
    return F.expr("CAST(event_timestamp AS DATE) AS event_date")


def step_counts(steps: tuple[str, ...] = STEPS) -> list[Column]:
    """Return one event count aggregate per funnel step."""
    return [
        F.expr(f"count_if(event_type = '{step}') AS {STEP_COUNTS[step]}")
        for step in steps
    ]


def money_total(amount: str, condition: str = "true") -> Column:
    """Sum `amount` over rows matching `condition` as decimal(20,2), returning 0 if none match."""
    return F.expr(
        f"CAST(coalesce(sum(IF({condition}, {amount}, NULL)), 0) AS DECIMAL(20, 2))"
    )


def timed_user_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null user ID and timestamp."""
    return events.filter("user_id IS NOT NULL AND event_timestamp IS NOT NULL")


def product_events(
    events: DataFrame, steps: tuple[str, ...] = PRODUCT_STEPS
) -> DataFrame:
    """Filter to events in `steps` that have a product ID, including those from logged-out users."""
    return events.filter(F.col("event_type").isin(*steps)).filter(
        "product_id IS NOT NULL"
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select `event_id` and `columns`, dropping redelivered duplicates.

    Rows with the same ID are identical, so `distinct` is sufficient and partially deduplicates before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def deduplicate_purchases(events: DataFrame, *columns: str) -> DataFrame:
    """Select `event_id`, `event_type`, `columns` and purchase `revenue`, deduplicating only purchases.

    Intended for reports where duplicates affect only revenue. Other events (about 90% of rows) skip the
    shuffle and are returned with null revenue.
    """
    selected_columns = ("event_type", *columns)
    purchases = deduplicate_events(
        events.filter("event_type = 'purchase'"), *selected_columns, "revenue"
    )
    non_purchases = events.filter("event_type IS DISTINCT FROM 'purchase'").select(
        "event_id", *selected_columns
    )
    return purchases.unionByName(non_purchases, allowMissingColumns=True)
