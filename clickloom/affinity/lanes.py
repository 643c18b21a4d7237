"""Co-locate users with similar baskets so that each product's lookup data is shuffled to few partitions.

This affects partitioning only. Baskets that cluster poorly increase the shuffle size but never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ordered import with_running_total
from clickloom.plans.scratch import materialize

# Target number of basket rows per bucket.
_ROWS_PER_BUCKET = 100_000
# Best sellers co-occur with everything, so a partner counts only if at least this share of its users have the product.
_MIN_PARTNER_SHARE = 0.01
# Number of times a product's cluster leader is replaced by that leader's own leader.
_PROPAGATION_ITERATIONS = 2


class UserBuckets:
    """Sort the users of materialized `baskets` by dominant product cluster and split them into balanced buckets.

    `partners` is the output of `co_occurring_products` for the same baskets. `niches` maps each clustered product to
    its cluster id (`niche`), `users` maps each user to a bucket id (`lane`), and the `baskets` attribute holds the
    input rows with `lane` added.
    """

    def __init__(self, baskets: DataFrame, partners: DataFrame):
        row_count = baskets.count()
        self._count = max(
            baskets.sparkSession.sparkContext.defaultParallelism,
            row_count // _ROWS_PER_BUCKET,
        )
        self.niches = _cluster_products(partners)
        cluster_counts = (
            baskets.join(self.niches, "product_id", "left")
            .groupBy("user_id", "niche")
            .count()
        )
        dominant_clusters = cluster_counts.groupBy("user_id").agg(
            F.expr("max(struct(niche IS NOT NULL, count, niche)).niche AS niche"),
            F.expr("sum(count) AS owned"),
        )
        running_totals = with_running_total(
            dominant_clusters, [], ["niche", "user_id"], "owned", "up_to"
        )
        bucket_expr = f"int((up_to - owned) DIV {row_count // self._count + 1}) AS lane"
        self.users = materialize(running_totals.selectExpr("user_id", bucket_expr))
        self.baskets = materialize(baskets.join(self.users, "user_id"))

    def look_up(self, df: DataFrame, **lookup_tables: DataFrame) -> DataFrame:
        """Left-join each lookup table to `df`, using its keyword name as the join key.

        `df` must be materialized and have a `lane` column. Each lookup row is shuffled once per bucket that needs it,
        however many rows in that bucket share the key. The result has one partition per bucket, so grouping by `lane`
        and other columns needs no further shuffle.
        """
        joined = df.repartitionById(self._count, "lane")
        for join_key, table in lookup_tables.items():
            lookup = (
                df.select("lane", join_key)
                .distinct()
                .join(table, join_key)
                .repartitionById(self._count, "lane")
            )
            joined = joined.join(
                lookup.hint("shuffle_hash"), ["lane", join_key], "left"
            )
        return joined


def _cluster_products(partners: DataFrame) -> DataFrame:
    """Cluster products by propagating the lowest-hash id among each product and its partners, which tend to share it."""
    strong_pairs = partners.filter(
        f"common_users >= {_MIN_PARTNER_SHARE}D * partner_audience"
    )
    members = strong_pairs.selectExpr(
        "product_id", "stack(2, product_id, partner) AS member"
    )
    leaders = materialize(
        members.groupBy("product_id").agg(
            F.expr("min_by(member, xxhash64(member)) AS leader")
        )
    )
    assignments = leaders
    for _ in range(_PROPAGATION_ITERATIONS):
        next_hop = assignments.join(leaders.toDF("leader", "further"), "leader", "left")
        assignments = next_hop.selectExpr(
            "product_id", "coalesce(further, leader) AS leader"
        )
    return materialize(assignments.selectExpr("product_id", "hash(leader) AS niche"))
