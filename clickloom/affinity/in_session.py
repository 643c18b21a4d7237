"""Product co-occurrence and transitions within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.affinity.lift import basket_lift
from clickloom.functions.events import product_events
from clickloom.operators.graph import page_rank
from clickloom.operators.pairs import tiled_join
from clickloom.plans.scratch import materialize
from clickloom.sessions.cutting import DEFAULT_GAP_MINUTES, EVENT_ORDER, SESSION_KEY
from clickloom.sessions.labels import aggregate_session_products, session_sequences


def session_basket_lift(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Compute session-level lift, and confidence in both directions, for product pairs that share a session."""
    baskets = materialize(
        aggregate_session_products(events, product_events(events), gap_minutes)
    )
    return basket_lift(baskets, SESSION_KEY, "product_id").selectExpr(
        "a AS product_a",
        "b AS product_b",
        "baskets AS sessions",
        "baskets / baskets_a AS confidence_a_to_b",
        "baskets / baskets_b AS confidence_b_to_a",
        "lift",
    )


def viewed_then_bought(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Count the sessions in which one product was viewed and another bought afterwards.

    A high `instead_sessions` indicates that the bought product is a substitute; otherwise it is a complement.
    """
    session_products = materialize(
        aggregate_session_products(
            events,
            product_events(events, ("product_view", "purchase")),
            gap_minutes,
            first_view=("min", f"IF(event_type = 'product_view', {EVENT_ORDER}, NULL)"),
            last_purchase=("max", f"IF(event_type = 'purchase', {EVENT_ORDER}, NULL)"),
        )
    )
    viewed = session_products.filter("first_view IS NOT NULL").selectExpr(
        *SESSION_KEY,
        "product_id AS viewed_product",
        "first_view",
        "last_purchase IS NULL AS passed_over",
    )
    bought = session_products.filter("last_purchase IS NOT NULL").selectExpr(
        *SESSION_KEY, "product_id AS bought_product", "last_purchase"
    )
    view_session_counts = materialize(viewed.groupBy("viewed_product").count())
    return (
        tiled_join(viewed, bought, SESSION_KEY)
        .filter("viewed_product != bought_product AND first_view < last_purchase")
        .groupBy("viewed_product", "bought_product")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("count_if(passed_over) AS instead_sessions"),
        )
        .join(view_session_counts, "viewed_product")
        .selectExpr(
            "viewed_product",
            "bought_product",
            "sessions",
            "instead_sessions",
            "sessions / count AS share",
        )
    )


def product_transition_edges(
    events: DataFrame,
    event_types: tuple[str, ...] = ("product_view",),
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Return `(source, target, weight)` edges counting direct product-to-product transitions within sessions."""
    product_col = F.when(F.col("event_type").isin(*event_types), F.col("product_id"))
    return (
        session_sequences(events, product_col, gap_minutes)
        .filter("previous.value != value")
        .groupBy(F.expr("previous.value AS source"), F.expr("value AS target"))
        .agg(F.expr("count(*) AS weight"))
    )


def product_pagerank(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Compute each product's PageRank on the graph of product view transitions."""
    return page_rank(
        materialize(product_transition_edges(events, gap_minutes=gap_minutes))
    ).withColumnRenamed("node", "product_id")
