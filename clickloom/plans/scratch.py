"""Intermediate tables stored in the shared checkpoint directory, where they survive executor loss.

Each scratch directory gets a unique random name under `spark.checkpoint.dir`. Only directories created by this
module are ever deleted, either on application exit or at the end of a `short_lived_scratch` block.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import TypeVar
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.settings import is_local
from clickloom.sources import files

_Result = TypeVar("_Result")
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_made_in_block", default=None
)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    directory = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not directory:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        directory = tempfile.mkdtemp(prefix="clickloom-")
        fs, hadoop_path = files.resolve_path(spark, directory)
        fs.deleteOnExit(hadoop_path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(directory)
    return directory


@cache
def _application_folder(context: SparkContext, shared: str) -> str:
    directory = f"{shared}/clickloom-{uuid4().hex}"
    fs, hadoop_path = files.resolve_path(context, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return directory


def scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a new, unique scratch path in shared storage."""
    path = f"{_application_folder(spark.sparkContext, checkpoint_dir(spark))}/{name}-{uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, using the `reader` session if given.

    This safely truncates lineage, allows column pruning on each later read, and gives the planner accurate size
    statistics, so it broadcasts the result only if it is actually small and can split skewed joins against it.
    """
    spark = reader or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Required for long-running streams."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def discards_scratch(job: Callable[..., _Result]) -> Callable[..., _Result]:
    """Decorate a job to run in a `short_lived_scratch` block. Its first argument must be the SparkSession.

    Prevents scratch data from accumulating in long-running applications. The job must return only persisted output.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> _Result:
        with short_lived_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper
