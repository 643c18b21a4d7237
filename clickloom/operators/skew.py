"""Hot key detection, so that only keys with too many rows for one task incur the cost of skew handling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are never considered skewed.
CROWD_ROWS = 100_000
_BUCKETS = 2**16


def crowded(df: DataFrame, *keys: str, weight: str = "1") -> Column | None:
    """Return a predicate on `keys` that matches every hot key, or None if there are no hot keys.

    Rows are counted in a fixed number of hash buckets, which reads only the key columns and needs a minimal
    shuffle. The predicate also matches the few regular keys that share a bucket with a hot key.
    If `df` is pre-aggregated, `weight` gives the number of source rows that each row represents.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_BUCKETS})"
    bucket_counts = df.groupBy(F.expr(bucket_expr)).agg(
        F.expr(f"sum({weight}) AS size")
    )
    large_bucket_sizes = dict(bucket_counts.filter(f"size > {CROWD_ROWS}").collect())
    threshold = CROWD_ROWS + 2 * sum(large_bucket_sizes.values()) / _BUCKETS
    hot_buckets = [
        str(bucket_id)
        for bucket_id, size in large_bucket_sizes.items()
        if size > threshold
    ]
    return (
        F.expr(f"{bucket_expr} IN ({', '.join(hot_buckets)})") if hot_buckets else None
    )


def make_salted_joiner(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins `df` to a table with one row per `key`, salting hot keys across all cores.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. Use this when one side
    has just been aggregated by the join key, as in each iteration of a graph algorithm.
    """
    is_hot_key = crowded(df, key)
    if is_hot_key is None:
        return lambda lookup_df: df.join(lookup_df, key)
    num_salts = F.when(
        is_hot_key, df.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salted = df.withColumn("_lane", F.pmod(F.hash(*df.columns), num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return lambda lookup_df: salted.join(
        lookup_df.withColumn("_lane", all_salts), [key, "_lane"]
    ).drop("_lane")
