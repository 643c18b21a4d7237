"""Joins on nullable keys.

Only the size-bounded Bloom filter in `operators.sieve` has a broadcast hint. Spark broadcasts any other input only if
it is under `spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles, and adaptive execution splits hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def look_up(df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Left-join `lookup_df` on an integer key that is null in a large fraction of `df`.

    Null keys never match but would all be shuffled to one task, so they are salted with a hash of `salt_col`.
    """
    condition = F.expr(
        f"coalesce({key}, xxhash64({salt_col})) = _looked_up AND {key} IS NOT NULL"
    )
    return df.join(
        lookup_df.withColumnRenamed(key, "_looked_up"), condition, "left"
    ).drop("_looked_up")
