"""Co-occurrence and lift of products and categories over full user histories.

Lift is the ratio of the observed number of users with both items to the number expected under independence:
common users x total users / (users of A x users of B).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import (
    PRODUCT_STEPS,
    deduplicate_events,
    product_events,
    step_counts,
)
from clickloom.functions.ratios import ratio, rounded_ratio
from clickloom.operators.pairs import pair_count_changes, pairs_within_baskets
from clickloom.plans.running import run_concurrently
from clickloom.plans.scratch import materialize

PAIR = ("product_a", "category_a", "product_b", "category_b")
INTERACTION = ("user_id", "product_id", "category")

# A product seen under two categories pairs separately under each, but never with itself.
_VARIANT = "struct(product_id, category)"
# Maximum number of categories for which names are dictionary-encoded during pair generation and shuffles.
_NUMBERED_CATEGORIES = 256
_AS_PAIR = (
    "a.product_id AS product_a",
    "a.category AS category_a",
    "b.product_id AS product_b",
    "b.category AS category_b",
)


class CategoryEncoder:
    """Dictionary-encode the single-column `categories` to shrink shuffles. A no-op above `_NUMBERED_CATEGORIES`."""

    def __init__(self, categories: DataFrame):
        self._names = [
            name
            for name, in categories.dropna().distinct().take(_NUMBERED_CATEGORIES + 1)
        ]

    def numbered(self, df: DataFrame) -> DataFrame:
        """Encode the category columns of interactions or pairs as integers."""
        return self._convert(
            df, lambda names, name: F.array_position(names, name).cast("int")
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Decode the integers from `numbered` back to category names, preserving row order."""
        return self._convert(df, F.element_at)

    def _convert(
        self, df: DataFrame, convert: Callable[[Column, Column], Column]
    ) -> DataFrame:
        if len(self._names) > _NUMBERED_CATEGORIES:
            return df
        names = F.lit(self._names).cast("array<string>")
        columns = (
            column
            for column in ("category", "category_a", "category_b")
            if column in df.columns
        )
        return df.withColumns(
            {column: convert(names, F.col(column)) for column in columns}
        )


def distinct_interactions(
    events: DataFrame, event_types: tuple[str, ...] = PRODUCT_STEPS
) -> DataFrame:
    """Return the distinct (user, product, category) of product events. Logged-out visitors count as one null user."""
    return product_events(events, event_types).select(*INTERACTION).distinct()


def interaction_strengths(events: DataFrame) -> DataFrame:
    """Return each distinct interaction with its event count per type and its latest event timestamp."""
    return (
        deduplicate_events(
            product_events(events), *INTERACTION, "event_type", "event_timestamp"
        )
        .groupBy(*INTERACTION)
        .agg(*step_counts(PRODUCT_STEPS), F.expr("max(event_timestamp) AS last_seen"))
    )


def product_support(interactions: DataFrame) -> DataFrame:
    """Compute each product's known user count and share of all engaged users from `distinct_interactions`."""
    total_users = (
        interactions.select("user_id").distinct().selectExpr("count(*)").scalar()
    )
    return (
        _count_users_per_product(interactions)
        .withColumn("total_users", total_users)
        .selectExpr("*", "users / total_users AS support")
    )


def _count_users_per_product(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("product_id").agg(
        F.expr("count(DISTINCT user_id) AS users")
    )


def pair_counts(interactions: DataFrame) -> DataFrame:
    """Count the known users shared by each product pair. `interactions` must be distinct and materialized."""
    known_interactions = interactions.filter("user_id IS NOT NULL")
    encoder = CategoryEncoder(known_interactions.select("category"))
    return encoder.named(_count_pairs(encoder.numbered(known_interactions)))


def _count_pairs(
    interactions: DataFrame, item: str = _VARIANT, columns: tuple[str, ...] = _AS_PAIR
) -> DataFrame:
    pairs = (
        pairs_within_baskets(interactions, ["user_id"], item)
        .selectExpr(*columns)
        .filter("product_a != product_b")
    )
    return pairs.groupBy(*pairs.columns).agg(F.expr("count(*) AS co_occurrence_count"))


def with_lift(pairs: DataFrame, user_counts: DataFrame, total_users: int) -> DataFrame:
    """Add `lift`, rounded to two decimals, to the output of `pair_counts`, given per-product and total user counts."""
    with_users_a = pairs.join(user_counts.toDF("product_a", "users_a"), "product_a")
    return _score_pairs(
        with_users_a.join(user_counts.toDF("product_b", "users_b"), "product_b"),
        total_users,
    )


def _score_pairs(pairs: DataFrame, total_users: int) -> DataFrame:
    lift = rounded_ratio(
        ["co_occurrence_count", str(total_users)], ["users_a", "users_b"], 2
    )
    return pairs.select(*PAIR, "co_occurrence_count", lift.alias("lift"))


def sort_by_lift(pairs: DataFrame) -> DataFrame:
    """Sort pairs by descending lift, breaking ties by product id."""
    return pairs.orderBy(F.desc("lift"), "product_a", "product_b")


def product_lift(
    events: DataFrame,
    event_types: tuple[str, ...] = PRODUCT_STEPS,
    ordered: bool = False,
) -> DataFrame:
    """Compute the co-occurrence count and lift of every product pair that shares a user.

    User counts are joined to the products before pairing, which avoids a join on the much larger set of pairs. If
    `ordered` is true, the result is sorted with `sort_by_lift`.
    """
    interactions = materialize(distinct_interactions(events, event_types))
    known_interactions = interactions.filter("user_id IS NOT NULL")
    encoder, user_counts, total_users = run_concurrently(
        events.sparkSession,
        lambda: CategoryEncoder(known_interactions.select("category")),
        lambda: materialize(_count_users_per_product(interactions)),
        interactions.select("user_id").distinct().count,
    )
    basket_items = materialize(
        encoder.numbered(known_interactions).join(user_counts, "product_id")
    )
    columns = (*_AS_PAIR, "a.users AS users_a", "b.users AS users_b")
    scored = _score_pairs(
        _count_pairs(basket_items, "struct(product_id, category, users)", columns),
        total_users,
    )
    return encoder.named(sort_by_lift(scored) if ordered else scored)


def count_interaction_events(events: DataFrame, weight: str = "1") -> DataFrame:
    """Sum `weight` over the product events of each (user, product, category) into an `events` column."""
    return (
        product_events(events)
        .groupBy(*INTERACTION)
        .agg(F.expr(f"sum({weight}) AS events"))
    )


def compare_interactions(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Flag whether each interaction `existed` before and `exists` after adding `deltas` to the `stored` counts.

    Both inputs come from `count_interaction_events`.
    """
    combined = stored.selectExpr("*", "true AS existed").union(
        deltas.selectExpr("*", "false")
    )
    return combined.groupBy(*INTERACTION).agg(
        F.expr("any(existed) AS existed"), F.expr("sum(events) > 0 AS exists")
    )


def user_count_deltas(diff: DataFrame) -> DataFrame:
    """Compute each product's change in `users` from the output of `compare_interactions`.

    The row with a null `product_id` holds the change in total engaged users.
    """
    delta = F.expr("int(any(exists)) - int(any(existed)) AS change")
    by_user = diff.groupingSets(
        [["user_id", "product_id"], ["user_id"]], "user_id", "product_id"
    ).agg(delta)
    nonzero_deltas = by_user.filter(
        "change != 0 AND (user_id IS NOT NULL OR product_id IS NULL)"
    )
    return nonzero_deltas.groupBy("product_id").agg(F.expr("sum(change) AS users"))


def pair_count_deltas(diff: DataFrame) -> DataFrame:
    """Compute each pair's change in co-occurrence count from the materialized output of `compare_interactions`."""
    basket_items = diff.filter("user_id IS NOT NULL").selectExpr(
        "user_id", f"{_VARIANT} AS item", "existed", "exists"
    )
    deltas = pair_count_changes(basket_items, "user_id", "item")
    return deltas.selectExpr(*_AS_PAIR, "change AS co_occurrence_count").filter(
        "product_a != product_b"
    )


def category_lift(events: DataFrame) -> DataFrame:
    """Compute per-category user counts, common users and lift for every category pair that shares a user."""
    valid_events = product_events(events).filter(
        "user_id IS NOT NULL AND category IS NOT NULL"
    )
    scored = basket_lift(
        materialize(valid_events.select("user_id", "category").distinct()),
        ["user_id"],
        "category",
    )
    return scored.selectExpr(
        "a AS category_a",
        "b AS category_b",
        "baskets_a AS users_a",
        "baskets_b AS users_b",
        "baskets AS common_users",
        "lift",
    )


def basket_lift(basket_items: DataFrame, basket: list[str], item: str) -> DataFrame:
    """Compute the joint and per-item basket counts and the unrounded `lift` of each item pair `a` < `b`.

    `basket_items` must be distinct, free of nulls and materialized.
    """
    support_counts, total_baskets, pairs = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(basket_items.groupBy(item).count()),
        basket_items.select(*basket).distinct().count,
        lambda: pairs_within_baskets(basket_items, basket, item),
    )
    return (
        pairs.groupBy("a", "b")
        .agg(F.expr("count(*) AS baskets"))
        .join(support_counts.toDF("a", "baskets_a"), "a")
        .join(support_counts.toDF("b", "baskets_b"), "b")
        .withColumn(
            "lift", ratio(["baskets", str(total_baskets)], ["baskets_a", "baskets_b"])
        )
    )
