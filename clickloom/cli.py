"""Run a clickloom job. Table arguments are catalog names, or Parquet paths if they contain a slash."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from clickloom.affinity import jobs as affinity
from clickloom.audience import jobs as audience
from clickloom.catalog import jobs as catalog
from clickloom.funnels import jobs as funnels
from clickloom.ingest import jobs as ingest
from clickloom.ingest import retention
from clickloom.models import jobs as models
from clickloom.models.store import UnknownModelError
from clickloom.plans import batches, releases
from clickloom.plans.running import JobResult
from clickloom.plans.settings import open_session
from clickloom.sessions import jobs as sessions
from clickloom.sources import shop
from clickloom.sources.tables import replace_table, require_disjoint_paths
from clickloom.streaming import counters, events, timelines
from clickloom.streaming.runner import StreamSource

_AREAS = ("ingest", "catalog", "sessions", "funnels", "audience", "affinity", "models")
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that run on a shop's data directory, keyed by `<area>.<function>`."""
    reports = {}
    for area in _AREAS:
        module = import_module(f"clickloom.{area}.queries")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__annotations__ == {
                "spark": SparkSession,
                "data_dir": str,
                "return": DataFrame,
            }:
                reports[f"{area}.{name}"] = query
    return reports


def write_report(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> JobResult:
    """Run a report on a shop's data directory and overwrite the output table with the result."""
    reports = discover_reports()
    if name not in reports:
        raise ValueError(f"There is no report {name}; choose from {', '.join(reports)}")
    require_disjoint_paths(
        spark, [table.path(data_dir) for table in shop.TABLES], [output]
    )
    return JobResult(replace_table(reports[name](spark, data_dir), output))


JOBS: dict[str, Callable[..., JobResult]] = {
    "build-events": ingest.build_events,
    "load-lines": ingest.load_lines,
    "check-quality": ingest.report_quality,
    "curate": ingest.curate,
    "merge-deliveries": ingest.merge_deliveries,
    "expire-events": retention.expire_events,
    "apply-product-changes": catalog.apply_product_changes,
    "product-history": catalog.build_product_history,
    "sessions": sessions.build_sessions,
    "update-sessions": sessions.update_sessions,
    "map-session-ids": sessions.map_session_ids,
    "funnel": funnels.build_funnel,
    "update-daily-funnel": funnels.update_daily_funnel,
    "sample-funnel": funnels.sample_funnel,
    "remove-robots": audience.remove_robots,
    "reach": audience.build_reach,
    "product-pairs": affinity.build_product_pairs,
    "update-product-pairs": affinity.update_product_pairs,
    "related-products": affinity.build_related_products,
    "train": models.train,
    "score-catalog": models.score_catalog,
    "compare-versions": models.compare_versions,
    "tune": models.tune,
    "train-segments": models.train_segments,
    "history-features": models.build_history_features,
    "forecast-demand": models.forecast_demand,
    "analytics": batches.run_analytics,
    "refresh-all": batches.refresh_all,
    "publish-release": releases.publish_release,
    "stream-lines": events.ingest_lines,
    "stream-hits": events.enrich,
    "stream-dedup": events.deduplicate,
    "stream-cart-scores": events.score_carts,
    "stream-funnel": counters.funnel,
    "stream-revenue": counters.revenue_windows,
    "stream-trending": counters.trending_products,
    "stream-pairs": counters.pair_counts,
    "stream-sessions": timelines.sessions,
    "stream-cart-outcomes": timelines.cart_outcomes,
    "report": write_report,
}


def _add_flags(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one flag per parameter of `target` to keep the CLI in sync with the job's signature."""
    for parameter in inspect.signature(target).parameters.values():
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is StreamSource:
            _add_flags(parser, StreamSource)
        elif arg_type is not SparkSession:
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(arg_type, arg_type),
                **kwargs,
            )


def _call_with_args(target: Callable, args: dict[str, Any]) -> Any:
    parameters = inspect.signature(target).parameters.values()
    return target(
        **{
            p.name: (
                _call_with_args(StreamSource, args)
                if p.annotation is StreamSource
                else args[p.name]
            )
            for p in parameters
        }
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_flags(subparser, job)
        if job is write_report:
            subparser.epilog = "\n".join(
                f"{report:38}{query.__doc__}"
                for report, query in discover_reports().items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print its metrics as a single JSON line."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = open_session(f"clickloom {args['job']}")
    try:
        result = _call_with_args(JOBS[args["job"]], {**args, "spark": spark})
    except (ValueError, FileExistsError, UnknownModelError) as exc:
        raise SystemExit(f"clickloom {args['job']}: {exc}") from exc
    print(json.dumps({"job": args["job"], **result.report}, default=str))
