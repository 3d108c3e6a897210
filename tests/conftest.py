"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a daylight saving time zone. No result may depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Neither feature affects results, and both slow down the many small test queries.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A directory of small tables with many edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A directory of empty tables with the same schemas as the edge-case tables."""
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def settings(spark):
    """A function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def hard_runs(spark, tmp_path_factory):
    """Edge-case score distributions, as a Spark DataFrame and a pandas DataFrame per ``run_id``."""
    scores = made_up.make_edge_case_runs(4000)
    path = tmp_path_factory.mktemp("runs") / "scores.parquet"
    scores.to_parquet(path)
    return spark.read.parquet(str(path)), dict(list(scores.groupby("run_id")))


@pytest.fixture
def metered(spark):
    """A function that instruments a DataFrame to report how many times it has been scanned."""

    def attach_scan_counter(df):
        n_rows = df.count()
        rows_read = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return (
            df.mapInArrow(count_batch_rows, df.schema),
            lambda: rows_read.value / n_rows,
        )

    return attach_scan_counter


@pytest.fixture
def widest_stage(spark, request):
    """A function that returns the maximum task count of any stage in the test so far."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_max_stage_tasks():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.nodeid))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    context.setLocalProperty("spark.jobGroup.id", request.node.nodeid)
    yield get_max_stage_tasks
    context.setLocalProperty("spark.jobGroup.id", None)
