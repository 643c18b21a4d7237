"""Related products, recommendations, bundles and graph clusters based on product co-occurrence.

All functions use known users only and ignore categories. Because each result requires a minimum number of
common users, the 63 largest baskets need not be expanded into pairs; see `operators.pairs.frequent_sets`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.affinity.lanes import UserBuckets
from clickloom.functions.events import PRODUCT_STEPS, product_events
from clickloom.functions.ratios import exact_product, ratio, ratio_sort_key
from clickloom.operators import graph
from clickloom.operators.ordered import repeat_rows, top_per_group, with_row_number
from clickloom.operators.pairs import frequent_sets
from clickloom.operators.skew import crowded
from clickloom.plans.scratch import materialize

# Users with up to this many products are joined to only the top of the popularity ranking.
_SPARE_PLACES = 1_000


def user_baskets(
    events: DataFrame, event_types: tuple[str, ...] = PRODUCT_STEPS
) -> DataFrame:
    """The distinct `(user_id, product_id)` of known users' product events, materialized."""
    known_user_events = product_events(events, event_types).filter(
        "user_id IS NOT NULL"
    )
    return materialize(known_user_events.select("user_id", "product_id").distinct())


def _user_count(baskets: DataFrame) -> str:
    return str(baskets.select("user_id").distinct().count())


def _count_common_users(baskets: DataFrame, min_users: int) -> DataFrame:
    return next(frequent_sets(baskets, "user_id", "product_id", min_users, max_size=2))


def co_occurring_products(baskets: DataFrame, min_users: int = 2) -> DataFrame:
    """Pair each product with every `partner` sharing at least `min_users` users.

    Each row includes `common_users` and the audience size of both products.
    """
    return _count_common_users(baskets, min_users).selectExpr(
        "stack(2, item_1, support_1, item_2, support_2, item_2, support_2, item_1, support_1)"
        " AS (product_id, audience, partner, partner_audience)",
        "baskets AS common_users",
    )


def related_products(
    events: DataFrame, count: int = 10, min_users: int = 3
) -> DataFrame:
    """Return each product's top `count` related products by exact lift, requiring `min_users` common users."""
    baskets = user_baskets(events)
    order = [
        ratio_sort_key("common_users", "partner_audience").desc(),
        F.desc("common_users"),
        "partner",
    ]
    return top_per_group(
        co_occurring_products(baskets, min_users),
        ["product_id"],
        order,
        count,
        "related_rank",
    ).select(
        "product_id",
        "related_rank",
        F.expr("partner AS related_product_id"),
        "common_users",
        ratio(
            ["common_users", _user_count(baskets)], ["audience", "partner_audience"]
        ).alias("lift"),
        F.expr("common_users / audience AS confidence"),
    )


def neighbour_candidates(
    baskets: DataFrame,
    strength: str = "common_users",
    neighbours: int = 20,
    min_users: int = 2,
    partners: DataFrame | None = None,
    lanes: UserBuckets | None = None,
) -> DataFrame:
    """Return `(user_id, product_id, score, lane)` for unseen products among the top neighbours of a user's products.

    `strength` is a SQL expression over `common_users`, `audience` and `partner_audience`. It ranks each product's
    neighbours and is summed into the score. Pass `partners` and `lanes` if already computed for `baskets`.

    Each neighbour list is shuffled once per bucket that needs it and exploded only there, so per-user aggregation
    and ranking need no further shuffle. Rows of skewed users stay distributed across partitions.
    """
    partners = (
        co_occurring_products(baskets, min_users) if partners is None else partners
    )
    scored = partners.selectExpr("product_id", "partner", f"{strength} AS strength")
    nearest = top_per_group(
        scored, ["product_id"], [F.desc("strength"), "partner"], neighbours, "place"
    )
    grouped = nearest.groupBy("product_id").agg(
        F.expr("collect_list(struct(partner, strength)) AS nearest")
    )
    lookup = materialize(
        grouped.selectExpr(
            "product_id", "nearest.partner AS partners", "nearest.strength AS strengths"
        )
    )
    lanes = lanes or UserBuckets(baskets, partners)
    is_hot_key = crowded(baskets, "user_id")
    if is_hot_key is None:
        return _sum_candidate_scores(lanes.look_up(lanes.baskets, product_id=lookup))
    bucketed = lanes.look_up(lanes.baskets.filter(~is_hot_key), product_id=lookup)
    skewed = (
        lanes.baskets.filter(is_hot_key)
        .repartition("product_id")
        .join(lookup, "product_id", "left")
    )
    return _sum_candidate_scores(bucketed).union(_sum_candidate_scores(skewed))


def _sum_candidate_scores(basket_neighbours: DataFrame) -> DataFrame:
    # Append the user's own products with a null strength so they can be filtered out without a separate anti-join.
    candidates_expr = "arrays_zip(array_append(coalesce(partners, array()), product_id), coalesce(strengths, array()))"
    return (
        basket_neighbours.selectExpr(
            "lane", "user_id", f"inline({candidates_expr}) AS (product_id, strength)"
        )
        .groupBy("lane", "user_id", "product_id")
        .agg(F.expr("sum(strength) AS score"), F.expr("any(strength IS NULL) AS owned"))
        .filter("NOT owned")
        .select("user_id", "product_id", "score", "lane")
    )


def popular_candidates(
    baskets: DataFrame, count: int, users: DataFrame | None = None
) -> DataFrame:
    """Return `(user_id, product_id, score)` for at least the `count` most popular unseen products per user.

    The top `basket size + count` ranks always contain `count` unseen products, which avoids a cross join with the
    full catalog. For all but the largest baskets, the ranks of a user's own products are removed before the rest
    are exploded. The score is the product's user count. If given, `users` restricts the result to those users.
    """
    user_counts = baskets.groupBy("product_id").agg(F.expr("count(*) AS score"))
    ranking = materialize(
        with_row_number(user_counts, [], [F.desc("score"), "product_id"], "place")
    )
    target_baskets = (
        baskets if users is None else baskets.join(users, "user_id", "semi")
    )
    top_products = materialize(ranking.filter(f"place <= {count + _SPARE_PLACES}"))
    rank_limits = materialize(
        target_baskets.join(top_products, "product_id", "left")
        .groupBy("user_id")
        .agg(
            F.expr(f"count(*) + {count} AS depth"),
            F.expr("collect_list(place) AS taken"),
        )
    )
    is_large_basket = F.col("depth") > count + _SPARE_PLACES
    unseen_ranks_expr = "explode(array_except(sequence(1L, depth), taken)) AS place"
    top_recs = (
        rank_limits.filter(~is_large_basket)
        .selectExpr("user_id", unseen_ranks_expr)
        .join(top_products, "place")
    )
    heavy_users = materialize(rank_limits.filter(is_large_basket).drop("taken"))
    candidates = repeat_rows(heavy_users, "depth", "above").join(
        ranking, F.expr("place = above + 1")
    )
    heavy_user_recs = candidates.join(
        baskets.join(heavy_users, "user_id", "semi"), ["user_id", "product_id"], "anti"
    )
    return top_recs.select("user_id", "product_id", "score").union(
        heavy_user_recs.select("user_id", "product_id", "score")
    )


def top_n_per_user(candidates: DataFrame, count: int) -> DataFrame:
    """Return each user's top `count` products by `score`, ranked in `rec_rank`. Ties go to the lower product id.

    If `candidates` has a `lane` column, ranking runs within each bucket and the column is preserved.
    """
    bucket_cols = ["lane"] if "lane" in candidates.columns else []
    ranked = top_per_group(
        candidates,
        ["user_id", *bucket_cols],
        [F.desc("score"), "product_id"],
        count,
        "rec_rank",
    )
    return ranked.select("user_id", "rec_rank", "product_id", "score", *bucket_cols)


def recommend_from_neighbours(events: DataFrame, count: int = 10) -> DataFrame:
    """Recommend the top `count` unseen products per user, scored by co-occurrence with the user's products."""
    return top_n_per_user(neighbour_candidates(user_baskets(events)), count).drop(
        "lane"
    )


def purchase_bundles(
    events: DataFrame, min_buyers: int = 3, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products bought by at least `min_buyers` users, with their lift."""
    baskets = user_baskets(events, ("purchase",))
    total_buyers = _user_count(baskets)
    bundles_by_size = []
    for size, itemsets in enumerate(
        frequent_sets(baskets, "user_id", "product_id", min_buyers, max_size), start=2
    ):
        product_exprs = (
            f"{f'item_{i}' if i <= size else 'bigint(NULL)'} AS product_{i}"
            for i in range(1, max_size + 1)
        )
        lift = ratio(
            ["baskets", *[total_buyers] * (size - 1)],
            [f"support_{i}" for i in range(1, size + 1)],
        )
        bundles_by_size.append(
            itemsets.withColumn("lift", lift).selectExpr(
                *product_exprs, f"{size} AS set_size", "baskets AS buyers", "lift"
            )
        )
    return reduce(DataFrame.union, bundles_by_size)


def strong_lift_edges(
    events: DataFrame, min_users: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return undirected `(source, target)` edges for pairs meeting `min_users` and `min_lift`, using exact lift."""
    baskets = user_baskets(events)
    is_strong = exact_product("baskets", _user_count(baskets)) >= exact_product(
        str(min_lift), "support_1", "support_2"
    )
    return (
        _count_common_users(baskets, min_users)
        .filter(is_strong)
        .selectExpr("item_1 AS source", "item_2 AS target")
    )


def product_components(edges: DataFrame) -> DataFrame:
    """Return each product's connected component (identified by its lowest product id), component size and degree."""
    degrees = (
        graph.symmetrize_edges(edges)
        .groupBy(F.expr("source AS product_id"))
        .agg(F.expr("count(*) AS degree"))
    )
    members = _with_group_size(
        materialize(graph.connected_components(edges)), "component"
    )
    return members.join(degrees, "product_id")


def product_communities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each product's community, detected by label propagation, and the community size."""
    return _with_group_size(graph.propagate_labels(edges, iterations), "community")


def _with_group_size(membership: DataFrame, kind: str) -> DataFrame:
    members = membership.toDF("product_id", f"{kind}_id")
    sizes = materialize(
        members.groupBy(f"{kind}_id").agg(F.expr(f"count(*) AS {kind}_size"))
    )
    return members.join(sizes, f"{kind}_id").select("product_id", *sizes.columns)
