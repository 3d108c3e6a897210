"""Tests that streaming output matches batch output after a restart and a micro-batch replay."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from stratafold.plans.decisions import fold_confusion
from stratafold.plans.inputs import load_stratified_trips
from stratafold.sources import filesystem
from stratafold.sources.tables import read_input
from stratafold.sources.versions import read_table
from stratafold.streaming import jobs
from stratafold.streaming.feed import Feed, UpsertWriter, create_aggregation_session
from stratafold.trips.columns import PICKUP
from tests.compare import assert_same_rows


@pytest.fixture
def replay(awkward_dir, tmp_path):
    """Return a function that streams a table to a job as four files and returns the output path.

    After two files, the job restarts from a checkpoint that lacks the last commit. This simulates
    a crash between writing that micro-batch and committing it.
    """

    def run_with_restart(table_name, start_query):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        input_dir = tmp_path / "inbox"
        output_path = str(tmp_path / "result")
        input_dir.mkdir()

        def write_and_process(parts, checkpoint):
            for part in parts:
                pq.write_table(rows[part::4], input_dir / f"part-{part}.parquet")
            query = start_query(
                Feed(str(input_dir), str(tmp_path / checkpoint), files_per_batch=1),
                output_path,
            )
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        def ignore_last_commit(directory, _names):
            return (
                ["1", ".1.crc", "1.crc", ".1.crc.crc"]
                if Path(directory).name == "commits"
                else []
            )

        assert write_and_process([0, 1], "first") == [0, 1]
        copytree(tmp_path / "first", tmp_path / "second", ignore=ignore_last_commit)
        assert write_and_process([2, 3], "second") == [1, 2, 3]
        return output_path

    return run_with_restart


def test_daily_strata(spark, awkward_dir, replay):
    start_query = partial(
        jobs.start_daily_strata, spark, zones=read_input(spark, awkward_dir, "zones")
    )
    trips = load_stratified_trips(spark, awkward_dir).toPandas()
    expected = trips.groupby(
        [trips[PICKUP].dt.date.rename("pickup_day"), "stratum"]
    ).size()
    actual = read_table(spark, replay("trips", start_query))
    assert_same_rows(actual.toPandas(), expected.reset_index(name="n_rows"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_fold_confusion(spark, awkward_dir, replay):
    actual = read_table(
        spark, replay("test_scores", partial(jobs.start_fold_confusion, spark))
    )
    assert_same_rows(actual.toPandas(), fold_confusion(spark, awkward_dir).toPandas())


def test_upsert_does_not_list_previous_versions_per_batch(spark, tmp_path, monkeypatch):
    UpsertWriter(spark, ["id"], str(tmp_path)).apply(
        spark.range(2).selectExpr("id", "1 AS total")
    )
    restarted_writer = UpsertWriter(spark, ["id"], str(tmp_path))
    with monkeypatch.context() as patched:
        patched.delattr(filesystem, "list_names")
        for _ in range(2):
            restarted_writer.apply(spark.range(1, 3).selectExpr("id", "5 AS total"))
    assert sorted(read_table(spark, str(tmp_path)).collect()) == [
        (0, 1),
        (1, 5),
        (2, 5),
    ]


def test_aggregation_session_is_isolated_and_inherits_config(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    agg_session = create_aggregation_session(spark, state_partitions=2)
    assert agg_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        s.conf.get("spark.sql.shuffle.partitions") for s in (agg_session, spark)
    ] == ["2", "8"]
