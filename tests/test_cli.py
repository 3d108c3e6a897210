"""Tests for the command-line interface."""

import shutil

import pytest

from stratafold.cli import main
from stratafold.plans import catalog
from stratafold.plans.inputs import load_clean_trips
from stratafold.sources.versions import read_table


def test_list_describes_every_query(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in catalog.get_all_queries())


def test_run_applies_settings_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    main(
        [
            "run",
            "trip_preview",
            "--data",
            tiny_dir,
            f"--output={tmp_path}",
            "--set",
            "n_rows=2",
        ]
    )
    assert "row_no" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/trip_preview").count() == 2


def test_query_runs_after_ingesting_raw_trips_and_zone_csv(
    spark, tiny_dir, tmp_path, capsys
):
    shutil.copyfile(
        f"{tiny_dir}/trips.parquet", tmp_path / "cab_tripdata_2024-01.parquet"
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone\n4,Manhattan,Old Market\n"
    )
    main(["ingest", str(tmp_path), "--output", f"{tmp_path}/data"])
    main(
        [
            "zones",
            f"{tmp_path}/zones.csv",
            "--airports",
            "132",
            "--output",
            f"{tmp_path}/data",
        ]
    )
    main(["run", "strata_sizes", "--data", f"{tmp_path}/data"])
    assert "Laborable|Aeropuerto|Tarjeta" in capsys.readouterr().out


def test_stream_processes_available_files_and_stops(spark, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(f"{tiny_dir}/trips.parquet", tmp_path / "inbox" / "trips.parquet")
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "table", "checkpoint")
    ]
    main(["stream", "daily-strata", "--data", tiny_dir, *path_args])
    total_rows = (
        read_table(spark, f"{tmp_path}/table").groupBy().sum("n_rows").first()[0]
    )
    assert total_rows == load_clean_trips(spark, tiny_dir).count()
