"""Jaccard similarity join on products' user sets, without generating every pair in every basket.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Two sets with a Jaccard index of at least t overlap
in at least a fraction t of each, so each product can exclude just under that fraction of its users (the suffix)
and still find every true match through the rest (the prefix). The suffix holds the users with the largest baskets,
who would generate the most pairs. Unlike MinHash, this has no false negatives, and a crawler cannot skew a bucket.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.affinity.neighbours import user_baskets
from clickloom.operators.pairs import pairs_within_baskets
from clickloom.plans.scratch import materialize


def similar_products(
    events: DataFrame, min_jaccard: float = 0.4, min_audience: int = 5
) -> DataFrame:
    """Find product pairs with at least `min_audience` users each and an exact `jaccard` of at least `min_jaccard`."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"The least Jaccard index must be above 0 and at most 1, got {min_jaccard}"
        )
    threshold = Decimal(str(min_jaccard))

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} >= {threshold} * (narrow.audience + wide.audience - ({overlap}))"

    basket_items = _with_cutoffs(user_baskets(events), threshold, min_audience)
    # Structs sort by cutoff first, so `narrow` is the product with the lower cutoff. The count covers
    # every common user up to that cutoff; any other common user must be in the suffix of `narrow`.
    candidates = materialize(
        pairs_within_baskets(
            basket_items.filter("basket_size <= product.cutoff"), ["user_id"], "product"
        )
        .withColumnsRenamed({"a": "narrow", "b": "wide"})
        .filter(meets_threshold("least(narrow.audience, wide.audience)"))
        .groupBy("narrow", "wide")
        .agg(F.expr("count(*) AS users"))
        .filter(meets_threshold("users + narrow.set_aside"))
    )
    suffix_users = basket_items.filter("basket_size > product.cutoff").selectExpr(
        "product AS narrow", "user_id"
    )
    wide_users = basket_items.selectExpr("product AS wide", "user_id")
    suffix_matches = candidates.join(suffix_users, "narrow").join(
        wide_users, ["wide", "user_id"], "semi"
    )
    return (
        candidates.unionByName(
            suffix_matches.selectExpr("narrow", "wide", "1L AS users")
        )
        .groupBy("narrow", "wide")
        .agg(F.expr("sum(users) AS common_users"))
        .filter(meets_threshold("common_users"))
        .selectExpr(
            "least(narrow.product_id, wide.product_id) AS product_a",
            "greatest(narrow.product_id, wide.product_id) AS product_b",
            "common_users",
            "common_users / (narrow.audience + wide.audience - common_users) AS jaccard",
        )
    )


def _with_cutoffs(
    baskets: DataFrame, threshold: Decimal, min_audience: int
) -> DataFrame:
    """Return `user_id`, `basket_size` and a `product` struct whose `cutoff` is the largest basket size in its prefix."""
    basket_sizes = materialize(
        baskets.groupBy("user_id").agg(F.expr("count(*) AS basket_size"))
    )
    baskets_with_size = baskets.join(basket_sizes, "user_id")
    # The windows process one row per distinct basket size, however many users the product has.
    size_window = Window.partitionBy("product_id").orderBy("basket_size")
    cutoffs = materialize(
        baskets_with_size.groupBy("product_id", "basket_size")
        .count()
        .withColumns(
            {
                "kept": F.sum("count").over(size_window),
                "audience": F.sum("count").over(Window.partitionBy("product_id")),
            }
        )
        .filter(
            f"audience >= {min_audience} AND audience - kept < {threshold} * audience"
        )
        .groupBy("product_id", "audience")
        .agg(
            F.expr("min(basket_size) AS cutoff"),
            F.expr("audience - min(kept) AS set_aside"),
        )
    )
    product_expr = "struct(cutoff, product_id, audience, set_aside) AS product"
    return materialize(
        baskets_with_size.join(cutoffs, "product_id").selectExpr(
            "user_id", "basket_size", product_expr
        )
    )
