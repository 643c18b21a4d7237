"""Order-dependent operations over groups of any size.

A window function processes a whole group in one task. These operators first range-partition the rows into evenly
sized chunks by sort order, so a large group spans many chunks. The window runs within each chunk, and a second
window over one summary row per chunk computes the carry-over from the preceding chunks.

`order_by` must uniquely order the rows of a group; an empty `group_by` orders the whole table.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import null_safe_join
from clickloom.plans.scratch import materialize

Order = Sequence[str | Column]

# Maximum number of copies of one row that a task generates at once.
_DUPLICATES_PER_BLOCK = 50_000


class _ChunkedAggregate(NamedTuple):
    """A window aggregate computed in chunks: `local` is a row's value within its chunk, `summary` aggregates a chunk,
    `carry` aggregates the summaries of preceding chunks, and `merge` combines the local value with that carry-over.
    """

    local: Column
    summary: Column
    carry: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


class _ChunkedRows:
    """A DataFrame range-partitioned into evenly sized chunks by `group_by` and `order_by`."""

    def __init__(self, df: DataFrame, group_by: Sequence[str], order_by: Order):
        # Range bounds are sampled, so chunk ids are only stable once materialized.
        partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
            "_chunk", F.spark_partition_id()
        )
        self.rows = materialize(
            partitioned if group_by else partitioned.withColumn("_all", F.lit(0))
        )
        self._group = list(group_by) or ["_all"]
        self._key = [*self._group, "_chunk"]
        self.window = Window.partitionBy(*self._key).orderBy(*order_by)

    def combine(self, **aggregates: _ChunkedAggregate) -> DataFrame:
        """Return the rows with one column added per aggregate.

        Only a group continuing from the previous chunk has a carry-over, so that join input has at most one row per chunk.
        """
        df = self.rows.withColumns(
            {name: agg.local for name, agg in aggregates.items()}
        )
        if len(self.rows.inputFiles()) <= 1:
            return df.drop("_all", "_chunk")
        preceding_chunks = (
            Window.partitionBy(*self._group)
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = self.rows.groupBy(*self._key).agg(
            *(agg.summary.alias(name) for name, agg in aggregates.items())
        )
        inherited = F.struct(
            *(
                agg.carry(name).over(preceding_chunks).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_over = summaries.select(
            *self._key,
            F.when(F.count("*").over(preceding_chunks) > 0, inherited).alias(
                "_inherited"
            ),
        )
        joined = null_safe_join(
            df, carry_over.filter("_inherited IS NOT NULL"), self._key, "left"
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_inherited")[name])
            for name, agg in aggregates.items()
        }
        return joined.withColumns(merged_cols).drop("_all", "_chunk", "_inherited")


def _null_safe_add(local: Column, inherited: Column) -> Column:
    return F.coalesce(local + inherited, local, inherited)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the group's cumulative sum of the non-null `value_expr`, including the current row."""
    chunks = _ChunkedRows(df, group_by, order_by)
    total = F.expr(f"sum({value_expr})")
    running_total = total.over(chunks.window.rowsBetween(Window.unboundedPreceding, 0))
    return chunks.combine(
        **{output_col: _ChunkedAggregate(running_total, total, F.sum, _null_safe_add)}
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add a `sum` or `max` over the group's preceding rows for each keyword, e.g. `spent=("sum", "revenue")`."""
    chunks = _ChunkedRows(df, group_by, order_by)
    preceding_rows = chunks.window.rowsBetween(Window.unboundedPreceding, -1)

    def build_aggregate(agg_type: str, value_expr: str) -> _ChunkedAggregate:
        agg_fn, merge_fn = {"sum": (F.sum, _null_safe_add), "max": (F.max, F.greatest)}[
            agg_type
        ]
        return _ChunkedAggregate(
            agg_fn(F.expr(value_expr)).over(preceding_rows),
            agg_fn(F.expr(value_expr)),
            agg_fn,
            merge_fn,
        )

    return chunks.combine(
        **{name: build_aggregate(*spec) for name, spec in aggregates.items()}
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group, as a bigint."""
    return with_running_total(df, group_by, order_by, "1", output_col)


def with_row_number_for_duplicates(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Like `with_row_number`, but allows any number of duplicate rows. Duplicates get consecutive numbers."""
    row_counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    repeated = repeat_rows(
        with_running_total(row_counts, group_by, order_by, "_copies", "_up_to"),
        "_copies",
        "_copy",
    )
    return repeated.selectExpr(*df.columns, f"_up_to - _copy AS {output_col}")


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` among the preceding rows of the group."""
    sort_cols = [F.desc(column) if descending else F.asc(column) for column in order_by]
    chunks = _ChunkedRows(df, group_by, sort_cols)
    previous_value = F.last(value_col, ignorenulls=True).over(
        chunks.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_in_chunk = (F.min_by if descending else F.max_by)(
        value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    )
    return chunks.combine(
        **{
            output_col: _ChunkedAggregate(
                previous_value,
                last_in_chunk,
                partial(F.last, ignorenulls=True),
                F.coalesce,
            )
        }
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add the struct `output_col` with the key's latest `right` row at or before each `left` row's time, or null.

    With `forward`, match the first row at or after that time instead. A `right` row with a null time precedes all
    others, and `right` must have at most one row per key and time. The inputs are unioned and sorted, avoiding fan-out.
    """
    value_cols = [column for column in right.columns if column not in on]
    entries = right.select(
        *on, F.col(right_time_col).alias("_at"), F.struct(*value_cols).alias("_entry")
    )
    probes = left.withColumns(
        {"_at": F.col(left_time_col), "_spread": F.xxhash64(*left.columns)}
    )
    # Break timestamp ties so that the `right` row comes first in either sort direction.
    tiebreaker = F.expr("_entry IS NOT NULL" if forward else "_entry IS NULL")
    combined = probes.unionByName(entries, allowMissingColumns=True).withColumn(
        "_tie", tiebreaker
    )
    matched = with_previous(
        combined,
        on,
        ["_at", "_tie", "_spread"],
        "_entry",
        output_col,
        descending=forward,
    )
    return matched.filter("_entry IS NULL").select(*left.columns, output_col)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit on
    the map side, so a large group shuffles only `limit` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def repeat_rows(
    df: DataFrame, count_expr: str, index_col: str, block: int = _DUPLICATES_PER_BLOCK
) -> DataFrame:
    """Repeat each row `count_expr` times (at least once), numbering the copies from 0 in `index_col`.

    Large repeat counts are split across tasks.
    """
    blocks = df.withColumn(
        "_from", F.expr(f"explode(sequence(0L, {count_expr} - 1, {block}))")
    )
    indices = F.expr(
        f"explode(sequence(_from, least(_from + {block}, {count_expr}) - 1))"
    )
    # Fix the partition count, because adaptive execution would coalesce based on the tiny pre-explode size.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn(index_col, indices)
        .drop("_from")
    )
