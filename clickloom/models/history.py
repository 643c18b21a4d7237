"""Point-in-time features for purchase amount models, using only data from before each purchase to avoid leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import deduplicate_events
from clickloom.models.ridge import training_rows
from clickloom.operators.ordered import with_preceding_aggregates
from clickloom.plans.scratch import materialize

INPUT = (
    "event_id",
    "user_id",
    "product_id",
    "event_timestamp",
    "event_type",
    "revenue",
)
WEEK_HOURS = 168
_PURCHASE_REVENUE = "IF(event_type = 'purchase', revenue, NULL)"


def purchase_histories(events: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped training purchases with trailing 7-day user and product features.

    The window ends just before the purchase, so events with the same timestamp are excluded. `previous_purchase_at`
    has an unbounded lookback. All user features are null for a purchase without a user.
    """
    deduped_events = materialize(
        deduplicate_events(events.filter("event_timestamp IS NOT NULL"), *INPUT[1:])
    )
    purchases = training_rows(deduped_events).drop("event_type")
    product_events = deduped_events.filter("event_type IN ('product_view', 'purchase')")
    user_features = _aggregate_prior_week(
        deduped_events, "user_id", actions="count(*)", spent=f"sum({_PURCHASE_REVENUE})"
    )
    product_features = _aggregate_prior_week(
        product_events,
        "product_id",
        views="count_if(event_type = 'product_view')",
        sales=f"count({_PURCHASE_REVENUE})",
        earned=f"sum({_PURCHASE_REVENUE})",
    )
    return (
        purchases.join(user_features, ["user_id", "event_timestamp"], "left")
        .join(
            product_features.drop("previous_purchase_at"),
            ["product_id", "event_timestamp"],
        )
        .selectExpr(
            *purchases.columns,
            "IF(user_id IS NULL, NULL, coalesce(actions, 0)) AS user_events_7d",
            "CAST(IF(user_id IS NULL, NULL, coalesce(spent, 0)) AS DECIMAL(20, 2)) AS user_revenue_7d",
            "previous_purchase_at",
            "coalesce(views, 0) AS product_views_7d",
            "try_divide(double(earned), sales) AS product_avg_revenue_7d",
        )
    )


def _aggregate_prior_week(events: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Return trailing 7-day sums of `aggregates` and the previous purchase time, per key and purchase timestamp.

    A sliding window would send all events for a hot key to one task. To avoid that skew, each timestamp emits a
    positive delta immediately and a negative delta a week later, and their running total is computed in chunks.
    """
    timestamp_totals = (
        events.dropna(subset=[key])
        .groupBy(key, "event_timestamp")
        .agg(
            F.expr("any(event_type <=> 'purchase') AS bought"),
            *(
                F.expr(f"{aggregate} AS {name}_now")
                for name, aggregate in aggregates.items()
            ),
        )
    )
    bounds_expr = f"stack(2, event_timestamp, false, event_timestamp + INTERVAL {WEEK_HOURS} HOURS, true) AS (at, leaves)"
    deltas = materialize(timestamp_totals).selectExpr(
        "* EXCEPT (event_timestamp)", bounds_expr
    )
    running_totals = with_preceding_aggregates(
        deltas,
        [key],
        ["at", "leaves"],
        previous_purchase_at=("max", "IF(bought AND NOT leaves, at, NULL)"),
        **{
            name: ("sum", f"IF(leaves, -{name}_now, {name}_now)") for name in aggregates
        },
    )
    totals_at_purchase = running_totals.filter("bought AND NOT leaves")
    return totals_at_purchase.selectExpr(
        key, "at AS event_timestamp", "previous_purchase_at", *aggregates
    )
