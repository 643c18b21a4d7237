"""Job results and concurrent execution of a job's independent steps."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger("clickloom")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, read back from storage, and its reported metrics."""

    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)


def report_job_result(job: str, table: DataFrame, **metrics: Any) -> JobResult:
    """Log a completed job's metrics and return them with its output table."""
    _log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return JobResult(table, metrics)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in submission order. All actions finish before the first failure is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
