"""Product performance reports: funnels, best sellers, abandoned carts, entry products and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import week_start
from clickloom.functions.events import (
    PRODUCT_STEPS,
    deduplicate_events,
    deduplicate_purchases,
    money_total,
    product_events,
    step_counts,
)
from clickloom.operators.joins import null_safe_join
from clickloom.operators.ordered import with_row_number
from clickloom.plans.scratch import materialize
from clickloom.sessions.cutting import (
    DEFAULT_GAP_MINUTES,
    EVENT_ORDER,
    SESSION_KEY,
    session_id,
)
from clickloom.sessions.labels import aggregate_session_products


def product_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute viewers, cart users, buyers and revenue for every product in the catalog or in product events."""
    per_user = (
        deduplicate_purchases(product_events(events), "product_id", "user_id")
        .groupBy("product_id", "user_id")
        .agg(*step_counts(PRODUCT_STEPS), F.expr("sum(revenue) AS revenue"))
    )
    conditions = {
        "viewers": "product_views > 0",
        "cart_users": "add_to_carts > 0",
        "buyers": "purchases > 0",
        "convinced": "product_views > 0 AND purchases > 0",
    }
    per_product = per_user.groupBy("product_id").agg(
        *(
            F.expr(f"count_if(user_id IS NOT NULL AND {condition}) AS {name}")
            for name, condition in conditions.items()
        ),
        money_total("revenue").alias("revenue"),
    )
    catalog = products.selectExpr("product_id", "true AS listed", "category")
    return per_product.join(catalog, "product_id", "full").selectExpr(
        "product_id",
        "listed IS NOT NULL AS listed",
        "category",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("viewers", "cart_users", "buyers")
        ),
        "try_divide(convinced, viewers) AS view_to_buy_rate",
        "coalesce(revenue, 0) AS revenue",
    )


def weekly_best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per week and category.

    The previous week's rank is included even if it was outside the `top_n`.
    """
    purchases = product_events(events, ("purchase",)).filter(
        "event_timestamp IS NOT NULL AND revenue IS NOT NULL"
    )
    group_keys = ["week_start", "category"]
    sales = (
        deduplicate_events(
            purchases.withColumn("week_start", week_start("event_timestamp")),
            *group_keys,
            "product_id",
            "revenue",
        )
        .groupBy(*group_keys, "product_id")
        .agg(F.expr("count(*) AS purchases"), money_total("revenue").alias("revenue"))
    )
    ranked = with_row_number(
        sales, group_keys, [F.desc("revenue"), "product_id"], "place"
    )
    previous_ranks = ranked.selectExpr(
        "week_start + 7 AS week_start", "category", "product_id", "place AS previous"
    )
    return null_safe_join(
        ranked.filter(f"place <= {top_n}"),
        previous_ranks,
        [*group_keys, "product_id"],
        "left",
    ).selectExpr(
        *group_keys,
        "int(place) AS product_rank",
        "product_id",
        "purchases",
        "revenue",
        "int(previous) AS previous_rank",
    )


def abandoned_carts(
    events: DataFrame,
    products: DataFrame,
    recovery_hours: int = 168,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Return the products left in the cart at the end of each session, with their list price.

    `recovered_at` is the time of the user's next purchase of the product, if within `recovery_hours` of `carted_at`.
    """
    session_products = aggregate_session_products(
        events,
        product_events(events, ("add_to_cart", "purchase")),
        gap_minutes,
        last_cart=("max", f"IF(event_type = 'add_to_cart', {EVENT_ORDER}, NULL)"),
        last_purchase=("max", f"IF(event_type = 'purchase', {EVENT_ORDER}, NULL)"),
        first_purchase_at=("min", "IF(event_type = 'purchase', event_timestamp, NULL)"),
    )
    # An abandoned product's next purchase is in a later session, so one row per session is enough to find it.
    user_product_window_desc = Window.partitionBy("user_id", "product_id").orderBy(
        F.desc("session_no")
    )
    later_sessions = user_product_window_desc.rowsBetween(Window.unboundedPreceding, -1)
    abandoned = session_products.withColumn(
        "next_purchase_at", F.min("first_purchase_at").over(later_sessions)
    ).filter(
        "last_cart IS NOT NULL AND (last_purchase IS NULL OR last_purchase < last_cart)"
    )
    recovery_condition = f"next_purchase_at <= last_cart.event_timestamp + INTERVAL {recovery_hours} HOURS"
    return abandoned.join(
        products.select("product_id", "price"), "product_id", "left"
    ).select(
        session_id(),
        "user_id",
        "product_id",
        F.expr("last_cart.event_timestamp AS carted_at"),
        "price",
        F.expr(f"IF({recovery_condition}, next_purchase_at, NULL) AS recovered_at"),
    )


def entry_products(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Aggregate session outcomes by entry product, the first product the user interacted with in the session.

    A session has a purchase of the entry product, purchases of other products only, or no purchase. `dead_ends`
    counts sessions with no purchase and no interaction with any other product.
    """
    session_products = aggregate_session_products(
        events,
        product_events(events),
        gap_minutes,
        first=("min", EVENT_ORDER),
        bought=("max", "event_type = 'purchase'"),
    )
    sessions = session_products.groupBy(*SESSION_KEY).agg(
        F.expr("min(struct(first, product_id, bought)) AS entry"),
        F.expr("max(bought) AS converted"),
        F.expr("count(*) AS products"),
    )
    return sessions.groupBy("entry.product_id").agg(
        F.expr("count(*) AS sessions"),
        F.expr("count_if(entry.bought) AS bought_it"),
        F.expr("count_if(converted AND NOT entry.bought) AS bought_other"),
        F.expr("count_if(NOT converted AND products = 1) AS dead_ends"),
        F.expr("count_if(converted) / count(*) AS conversion"),
    )


def heavy_hitters(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find products in at least `1 / inverse_support` of the rows with a product ID, without counting every product.

    The first pass counts rows in a fixed number of hash buckets, like one row of a count-min sketch. A bucket's
    count is an upper bound for each product in it, so only products in the heavy buckets (at most
    `inverse_support` buckets) can qualify. The second pass counts only those. There are no false negatives.
    """
    bucketed_events = events.filter("product_id IS NOT NULL").selectExpr(
        "product_id", f"pmod(xxhash64(product_id), {64 * inverse_support}) AS bucket"
    )
    bucket_counts = materialize(bucketed_events.groupBy("bucket").count())
    total_rows = bucket_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    return (
        bucketed_events.join(
            bucket_counts.filter(f"count * {inverse_support} >= {total_rows}"),
            "bucket",
            "semi",
        )
        .groupBy("product_id")
        .agg(F.expr("count(*) AS approx_rows"), F.expr(f"{total_rows}L AS total_rows"))
        .filter(f"approx_rows * {inverse_support} >= total_rows")
    )
