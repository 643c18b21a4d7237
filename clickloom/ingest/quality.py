"""Profiling, validating and cleaning the event table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import PRODUCT_STEPS, STEPS, step_counts
from clickloom.operators.joins import look_up
from clickloom.schemas import EVENTS

_UNKNOWN_TYPE = f"(event_type IN {STEPS}) IS NOT TRUE"
# Violation conditions for row-level rules, followed by those for rules that need the product catalog.
_ROW_RULES = {
    "null_user": "user_id IS NULL",
    "null_timestamp": "event_timestamp IS NULL",
    "null_segment": "device IS NULL OR traffic_source IS NULL",
    "unknown_type": _UNKNOWN_TYPE,
    "missing_product": f"event_type IN {PRODUCT_STEPS} AND product_id IS NULL",
    "product_on_page_view": "event_type = 'page_view' AND product_id IS NOT NULL",
    "bad_purchase_revenue": "event_type = 'purchase' AND coalesce(revenue, 0) <= 0",
    "stray_revenue": "event_type IS DISTINCT FROM 'purchase' AND revenue != 0",
}
_CATALOG_RULES = {
    "unlisted_product": "product_id IS NOT NULL AND listed IS NULL",
    "category_mismatch": "listed AND category IS DISTINCT FROM listed_category",
}
# Rules that reject an event. The first one violated becomes its `reject_reason`.
_REJECTING_RULES = ("null_user", "null_timestamp", "unknown_type", "missing_product")
_LABELS = ("event_type", "device", "traffic_source")


def profile_events(events: DataFrame) -> DataFrame:
    """Return one row of counts for verifying a load: events, distinct users and products, and each funnel step."""
    return events.agg(
        F.expr("count(*) AS total_events"),
        F.expr("count(DISTINCT user_id) AS unique_users"),
        F.expr("count(DISTINCT product_id) AS unique_products"),
        *step_counts(),
    )


def check_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per data quality rule, with the number of rows that violate it.

    Events are pre-aggregated by product and category, so popular products do not skew the catalog join.
    """
    product_counts = events.groupBy("product_id", "category").agg(
        F.expr("count(*) AS size"),
        *(F.expr(f"count_if({cond}) AS {rule}") for rule, cond in _ROW_RULES.items()),
    )
    catalog = products.selectExpr(
        "product_id", "true AS listed", "category AS listed_category"
    )
    failure_exprs = {rule: rule for rule in _ROW_RULES} | {
        rule: f"IF({cond}, size, 0)" for rule, cond in _CATALOG_RULES.items()
    }
    totals = product_counts.join(catalog, "product_id", "left").selectExpr(
        "coalesce(sum(size), 0) AS total_rows",
        *(
            f"coalesce(sum({expr}), 0) AS {rule}"
            for rule, expr in failure_exprs.items()
        ),
    )
    duplicate_check = events.selectExpr(
        "'repeated_row' AS rule_name",
        "count(*) - count(DISTINCT event_id) AS failed_rows",
        "count(*) AS total_rows",
    )
    return duplicate_check.unionByName(
        totals.unpivot("total_rows", list(failure_exprs), "rule_name", "failed_rows")
    )


def curate_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate events, normalize labels, apply the catalog's category and set `reject_reason` on invalid rows.

    Labels are trimmed of spaces, and only ASCII letters are lowercased. The operation is idempotent.
    """
    normalized_labels = {
        label: F.expr(
            f"nullif(translate(trim({label}), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
        )
        for label in _LABELS
    }
    cleaned = (
        events.select(*EVENTS.names)
        .distinct()
        .withColumns(normalized_labels)
        .withColumn(
            "product_id", F.expr("IF(event_type = 'page_view', NULL, product_id)")
        )
    )
    reject_clauses = " ".join(
        f"WHEN {_ROW_RULES[rule]} THEN '{rule}'" for rule in _REJECTING_RULES
    )
    return (
        look_up(
            cleaned,
            products.selectExpr("product_id", "category AS listed_category"),
            "product_id",
            "event_id",
        )
        .withColumn(
            "category",
            F.expr(
                "IF(product_id IS NOT NULL, coalesce(listed_category, category), NULL)"
            ),
        )
        .selectExpr(*EVENTS.names, f"CASE {reject_clauses} END AS reject_reason")
    )
