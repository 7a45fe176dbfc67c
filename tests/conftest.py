"""Shared fixtures for Spark sessions and test exports."""

import contextlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tenantframe.operators.slicing import GROUP_ROWS_SETTING
from tenantframe.session import build_session, create_small_dataframe
from tenantframe.sources.table import Table
from tests.awkward import write_edge_case_export
from tests.support import Export, write_export, written_plans

# Exercise large-data code paths on small inputs, in a time zone whose daylight-saving gap overlaps the test data.
STRESS_SETTINGS = {
    GROUP_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start Spark outside the repository so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("executors")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def export(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Export]:
    session = request.getfixturevalue(
        "strained" if request.param == "awkward" else "spark"
    )
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    output_root = tmp_path_factory.mktemp("outputs")
    # Submit the jobs for all selected tests up front so that they run concurrently.
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if "export" in item.fixturenames
    }
    with written_plans(session) as plans, contextlib.closing(
        Export(session, data_dir, output_root, plans)
    ) as runner:
        for job in sorted(filter(None, selected_jobs), key=lambda job: job.__module__):
            runner.start(job)
        yield runner


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Table:
    return Table(spark, str(tmp_path / "table"))
