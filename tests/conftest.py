import os
from functools import partial

import pytest

from clickloom.plans.running import run_concurrently
from clickloom.plans.settings import open_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # With inputs this small, the JVM's optimizing compiler costs more time than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = open_session(
        "clickloom tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            # Keep even tiny inputs in multiple partitions to exercise cross-partition logic.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            # This time zone has a DST gap within the data's time range; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return made_up.write_shop(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return made_up.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_every_shop(spark, small_shop, awkward_shop, empty_shop):
    """Return a function that runs a check concurrently on the small, edge-case and (by default) empty datasets."""

    def run(check, empty=True):
        def check_dataset(data_dir):
            try:
                check(data_dir)
            except Exception as error:
                error.add_note(f"on the data in {data_dir}")
                raise

        data_dirs = [small_shop, awkward_shop, *([empty_shop] if empty else [])]
        run_concurrently(
            spark, *(partial(check_dataset, data_dir) for data_dir in data_dirs)
        )

    return run
