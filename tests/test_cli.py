"""End-to-end tests for the command-line interface."""

import json

import pytest

from clickloom import cli
from examples.demo_shop import build_demo_shop


def run(capsys, command):
    cli.main(command.split())
    return json.loads(capsys.readouterr().out.splitlines()[-1])


def test_sessions_report_and_stream_dedup_commands_on_demo_data(
    spark, tmp_path, capsys
):
    source = f"{tmp_path}/shop/raw_events.parquet"
    profile = build_demo_shop(spark, f"{tmp_path}/shop", scale=0.1).report
    session_stats = run(
        capsys,
        f"sessions --source {source} --output {tmp_path}/sessions --inactivity-minutes 45",
    )
    assert (
        0 < session_stats["converted_sessions"] < session_stats["total_sessions"] <= 600
    )
    run(
        capsys,
        f"report --name ingest.event_profile --data-dir {tmp_path}/shop --output {tmp_path}/profile",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/profile").first().total_events
        == profile["total_events"]
    )
    run(
        capsys,
        f"stream-dedup --source {source} --files-per-batch 2 --output {tmp_path}/stream",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/stream/events").count()
        == profile["total_events"]
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_includes_docstring_summary(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert cli.JOBS[job].__doc__.splitlines()[0] in capsys.readouterr().out


def test_unknown_report_error_lists_available_reports(spark, tmp_path):
    with pytest.raises(SystemExit, match="funnels.ordered_funnel"):
        cli.main(
            f"report --name nothing --data-dir {tmp_path} --output {tmp_path}/report".split()
        )
