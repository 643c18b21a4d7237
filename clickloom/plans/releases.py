"""Atomic publishing of the session, funnel and product pair tables as named, immutable releases.

A release's tables are stored in `<location>/releases/<name>`. Once all three are complete, a single marker is
created under `<location>/published` to publish the release, so readers never see a partial release.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.affinity.jobs import build_product_pairs
from clickloom.affinity.lift import PAIR, CategoryEncoder
from clickloom.functions.events import SEGMENT
from clickloom.funnels.jobs import build_funnel
from clickloom.plans.running import JobResult, report_job_result, run_concurrently
from clickloom.sessions.jobs import build_sessions
from clickloom.sources import files
from clickloom.sources.tables import (
    read_columns,
    read_table,
    require_disjoint_paths,
    require_same_source,
)

# Maps each table in a release to its build job and key columns.
OUTPUTS = {
    "sessions": (build_sessions, ("session_id",)),
    "funnel": (build_funnel, (*SEGMENT, "step")),
    "product_pairs": (build_product_pairs, PAIR),
}
_PUBLISHED_MARKER = "_PUBLISHED"


def publish_release(
    spark: SparkSession, source: str, location: str, release: str
) -> JobResult:
    """Build the session, funnel and pair tables from an event table, publish them atomically, and report the changes.

    The result's table compares each output with the previous release, if any. Rerunning an interrupted release
    completes the remaining steps. Reusing a release name with a different source is rejected.
    """
    if not release or "/" in release or release.startswith("."):
        raise ValueError(f"Not a usable name for a release: {release!r}")
    require_disjoint_paths(spark, [source], [location])
    read_columns(spark, source, schemas.EVENTS, schemas.EVENTS.names)
    release_dir = f"{location}/releases/{release}"
    history = list_published_releases(spark, location)
    require_same_source(spark, source, f"{release_dir}/_source")
    if release not in history:
        missing_tables = [
            name for name in OUTPUTS if not files.exists(spark, f"{release_dir}/{name}")
        ]
        run_concurrently(
            spark,
            *(
                partial(OUTPUTS[name][0], spark, source, f"{release_dir}/{name}")
                for name in missing_tables
            ),
        )
        files.touch(
            spark,
            f"{location}/published/{len(history) + 1:010d}-{release}/{_PUBLISHED_MARKER}",
        )
        history.append(release)
    previous_release = [None, *history][history.index(release)]
    return report_job_result(
        "publish",
        compare_releases(spark, location, previous_release, release),
        release=release,
        previous=previous_release,
    )


def list_published_releases(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the published releases, oldest first."""
    return [
        name.partition("-")[2]
        for name in sorted(
            files.list_marked_folders(spark, f"{location}/published", _PUBLISHED_MARKER)
        )
    ]


def read_release(
    spark: SparkSession, location: str, release: str | None = None
) -> dict[str, DataFrame]:
    """Read the tables of a published release, keyed by table name. Defaults to the latest release."""
    history = list_published_releases(spark, location)
    if not history or release not in (None, *history):
        raise ValueError(
            f"{location} has no published release {release or ''}".rstrip()
        )
    return {
        name: read_table(spark, f"{location}/releases/{release or history[-1]}/{name}")
        for name in OUTPUTS
    }


def compare_releases(
    spark: SparkSession, location: str, old_release: str | None, new_release: str
) -> DataFrame:
    """Return each table's row counts in both releases and the number of keys added, removed and changed.

    If `old_release` is None, the new release is compared against empty tables.
    """
    new_tables = read_release(spark, location, new_release)
    old_tables = (
        read_release(spark, location, old_release)
        if old_release
        else {name: df.filter("false") for name, df in new_tables.items()}
    )
    return reduce(
        DataFrame.union,
        (_diff_table(name, old_tables[name], new_tables[name]) for name in OUTPUTS),
    )


def _diff_table(name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    _, key_cols = OUTPUTS[name]
    if key_cols == PAIR:
        encoder = CategoryEncoder(
            old_df.union(new_df).selectExpr("stack(2, category_a, category_b)")
        )
        old_df, new_df = encoder.numbered(old_df), encoder.numbered(new_df)
    old_flagged = old_df.selectExpr("*", "true AS in_old").alias("old")
    new_flagged = new_df.selectExpr("*", "true AS in_new").alias("new")
    keys_match = " AND ".join(f"old.{column} <=> new.{column}" for column in key_cols)
    values_match = " AND ".join(
        f"old.{column} <=> new.{column}"
        for column in new_df.columns
        if column not in key_cols
    )
    return old_flagged.join(new_flagged, F.expr(keys_match), "full").selectExpr(
        f"'{name}' AS output_name",
        "count(in_old) AS old_rows",
        "count(in_new) AS new_rows",
        "count_if(in_old IS NULL) AS added_rows",
        "count_if(in_new IS NULL) AS removed_rows",
        f"count_if(in_old AND in_new AND NOT ({values_match})) AS changed_rows",
    )
