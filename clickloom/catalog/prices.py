"""Price reports based on point-in-time joins between events and list prices."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.catalog.edits import listing_timeline, price_periods
from clickloom.functions.events import deduplicate_events, product_events
from clickloom.ingest.hits import FALLBACK_PRICE
from clickloom.operators.ordered import as_of_join
from clickloom.plans.scratch import materialize

# Maximum valid revenue for a purchase, as a multiple of the list price.
MAX_PRICE_FACTOR = Decimal("2.99")


def audit_purchase_prices(
    events: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each purchase with the list price as of its timestamp and a validation `verdict` on its revenue."""
    timestamped_events = product_events(events, ("purchase",)).filter(
        "event_timestamp IS NOT NULL"
    )
    purchases = deduplicate_events(
        timestamped_events, "product_id", "event_timestamp", "revenue"
    )
    prices = listing_timeline(products, changes).select(
        "product_id", "changed_at", "listing.price"
    )
    price_expr = f"coalesce(in_force.price, {FALLBACK_PRICE})"
    return as_of_join(
        purchases, prices, ["product_id"], "event_timestamp", "changed_at", "in_force"
    ).selectExpr(
        *purchases.columns,
        "in_force.price AS list_price",
        f"""CASE WHEN revenue IS NULL THEN 'no_revenue'
                 WHEN revenue < {price_expr} THEN 'below'
                 WHEN revenue > round({MAX_PRICE_FACTOR} * {price_expr}, 2) THEN 'above'
                 ELSE 'ok' END AS verdict""",
    )


def price_change_effects(
    events: DataFrame, products: DataFrame, changes: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count a product's views and purchases before and after each change between two non-null list prices.

    Each window covers up to `window_days`, limited to the period when that price was in effect. The windows can
    differ in length, so `rate_change` compares purchases per view; it is null unless both windows have views.
    """
    periods = materialize(price_periods(products, changes))
    price_changes = periods.filter("old_price IS NOT NULL AND price IS NOT NULL")
    event_types = {"views": "product_view", "purchases": "purchase"}
    timestamped_events = product_events(events, tuple(event_types.values())).filter(
        "event_timestamp IS NOT NULL"
    )
    candidate_events = deduplicate_events(
        timestamped_events, "product_id", "event_timestamp", "event_type"
    ).join(price_changes, "product_id", "semi")
    # An event is 'after' the change that started its price period and 'before' the change that ended it.
    sides_expr = f"""stack(2, 'after', period.changed_at, event_timestamp < period.changed_at + INTERVAL {window_days} DAYS,
                        'before', period.ended_at, event_timestamp >= period.ended_at - INTERVAL {window_days} DAYS)"""
    metrics = {
        f"{name}_{side}": (side, event_type)
        for side in ("before", "after")
        for name, event_type in event_types.items()
    }
    event_counts = (
        as_of_join(
            candidate_events,
            periods,
            ["product_id"],
            "event_timestamp",
            "changed_at",
            "period",
        )
        .selectExpr(
            "product_id", "event_type", f"{sides_expr} AS (side, changed_at, is_near)"
        )
        .filter("is_near")
        .groupBy("product_id", "changed_at")
        .agg(
            *(
                F.expr(f"count_if((side, event_type) = {side_and_type}) AS {name}")
                for name, side_and_type in metrics.items()
            )
        )
    )
    return price_changes.join(
        event_counts, ["product_id", "changed_at"], "left"
    ).selectExpr(
        "product_id",
        "changed_at",
        "old_price",
        "price AS new_price",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        "try_divide(purchases_after, views_after) - try_divide(purchases_before, views_before) AS rate_change",
    )
