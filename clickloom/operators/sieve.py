"""Pre-filtering to avoid shuffling a large table when a join or `distinct` affects only a small fraction of its rows.

A size-bounded Bloom filter is broadcast, and definite non-matches skip the shuffle. Only candidate matches go on
to the exact comparison. Overfilling the filter increases the shuffle size but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.plans.scratch import materialize
from clickloom.sources.tables import repartition_for_write

# The filter is a table of 64-bit words. Each key sets three bits in one word.
_KEYS_PER_WORD = 6
_MAX_WORDS = 2**20


class BloomFilter:
    """A Bloom filter over the rows of `keys`, which is read more than once and should be materialized.

    DataFrames passed to the filter must contain the columns of `keys`, with the same types.
    """

    def __init__(self, keys: DataFrame):
        self._keys, self._size = keys, keys.count()
        hash_expr = f"xxhash64({', '.join(keys.columns)})"
        self._word = f"pmod(shiftright({hash_expr}, 18), {min(self._size // _KEYS_PER_WORD + 1, _MAX_WORDS)})"
        self._mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches and definite non-matches. Null is treated as a regular value."""
        if self._size == 0:
            return df.filter("false"), df
        words = self._keys.groupBy(F.expr(f"{self._word} AS _word")).agg(
            F.expr(f"bit_or({self._mask}) AS _bits")
        )
        joined = df.join(F.broadcast(words), F.expr(f"{self._word} = _word"), "left")
        might_match = F.expr(f"(({self._mask}) & ~coalesce(_bits, 0L)) = 0")
        return joined.filter(might_match).select(*df.columns), joined.filter(
            ~might_match
        ).select(*df.columns)

    def semi_join(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key. The result is exact."""
        candidates, _ = self.split(df)
        return candidates.join(self._keys, self._keys.columns, "semi").select(
            *df.columns
        )

    def anti_join(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any key. The result is exact."""
        candidates, unmatched = self.split(df)
        return unmatched.unionByName(
            candidates.join(self._keys, self._keys.columns, "anti")
        )


def distinct_rows(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a wide table that has few duplicates. `df` is read three times, so it should be a plain scan.

    Row hashes are shuffled to find candidate duplicates, and only those are compared in full. Other rows keep
    their partition and order. The deduplicated candidates are repartitioned for a write partitioned by `partition_by`.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates, unique_rows = (
        subset.drop("_hash")
        for subset in BloomFilter(materialize(duplicate_hashes)).split(hashed)
    )
    return unique_rows.union(repartition_for_write(candidates.distinct(), partition_by))
