"""Helpers for collecting DataFrame shuffle metrics."""

import re

from pyspark.sql import DataFrame

from clickloom.plans.settings import configured

_BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}
_SHUFFLE_STAGE_PATTERN = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
)


def _collect_shuffle_stats(frame: DataFrame) -> list[tuple[str, str, str]]:
    """Execute `frame` with automatic broadcast joins disabled and return `(size, unit, row count)` per shuffle stage."""
    spark = frame.sparkSession
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replanned_df = frame.select("*")
        replanned_df.collect()
    return _SHUFFLE_STAGE_PATTERN.findall(
        spark._jvm.PythonSQLUtils.explainString(
            replanned_df._jdf.queryExecution(), "formatted"
        )
    )


def shuffled_rows(frame: DataFrame) -> float:
    return sum(float(row_count) for _, _, row_count in _collect_shuffle_stats(frame))


def shuffled_bytes(frame: DataFrame) -> float:
    """Return the total uncompressed shuffle size in bytes."""
    return sum(
        float(size) * _BYTES_PER_UNIT[unit]
        for size, unit, _ in _collect_shuffle_stats(frame)
    )


def measure_writes(monkeypatch, module, metric_fn) -> list[float]:
    """Patch `module.replace_table` to append `metric_fn(df)` to the returned list on each subsequent write."""
    original_replace = module.replace_table
    metrics = []

    def measure_then_replace(df, *args, **kwargs):
        metrics.append(metric_fn(df))
        return original_replace(df, *args, **kwargs)

    monkeypatch.setattr(module, "replace_table", measure_then_replace)
    return metrics
