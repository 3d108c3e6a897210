"""Tests for file discovery, monthly ingestion and versioned writes, including interrupted jobs."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stratafold.plans.ingest import canonical_trips, import_zones, ingest_monthly_files
from stratafold.plans.quality import silver_layer
from stratafold.sources import versions
from stratafold.sources.job_output import read_report
from stratafold.sources.tables import read_input
from tests import made_up


@pytest.fixture
def folders(tmp_path):
    """Return source directories in search order: missing, no matching files, selected, unused."""
    for name in ("other", "inbox", "later"):
        (tmp_path / name).mkdir()
    single_trip = made_up.table(
        "trips", [made_up.make_trip(airport_fee=2.0)]
    ).drop_columns("file_month")
    drifted = single_trip.drop_columns(["airport_fee", "extra"]).append_column(
        "Airport_fee", [[3]]
    )
    for path, rows in {
        "other/cab_tripdata_2023-01.parquet": single_trip,
        "inbox/cab_tripdata_2024-01.parquet": single_trip,
        "inbox/cab_tripdata_2024-02.parquet": drifted.append_column(
            "remark", [["dropped"]]
        ),
        "inbox/cab_tripdata_2024-03.parquet.partial": single_trip,
        "inbox/zones.parquet": single_trip,
        "later/cab_tripdata_2024-04.parquet": single_trip,
    }.items():
        pq.write_table(rows, tmp_path / path)
    return [str(tmp_path / name) for name in ("missing", "other", "inbox", "later")]


def test_ingest_handles_schema_drift_between_files(spark, folders, tmp_path):
    ingested_df = ingest_monthly_files(spark, folders, f"{tmp_path}/data")
    actual = sorted(
        ingested_df.select("source", "file_month", "airport_fee", "extra").collect()
    )
    assert actual == [("cab", 1, 2.0, 0.0), ("cab", 2, 3.0, None)]
    report = read_report(spark, f"{tmp_path}/data")
    assert (len(report["files"]), report["n_rows"]) == (2, 2)
    assert canonical_trips(spark, f"{tmp_path}/data").count() == 2


def test_ingest_filters_by_month(spark, folders):
    assert ingest_monthly_files(spark, folders, months=[2]).select(
        "file_month"
    ).collect() == [(2,)]
    with pytest.raises(FileNotFoundError, match="no trip files"):
        ingest_monthly_files(spark, folders, months=[9])


def test_month_filter_does_not_fall_back_to_next_directory(spark, folders):
    with pytest.raises(FileNotFoundError, match=r"months \[4\] in .*inbox"):
        ingest_monthly_files(spark, folders, months=[4])


def test_import_zones_preserves_text_and_flags_airports(spark, tmp_path):
    lines = [
        "zone,Extra,LOCATIONID,Borough",
        '" A, ""b""\nü ",x,4,N/A',
        ',x,7,""',
        "C:\\,x,9,NULL",
    ]
    (tmp_path / "lookup.csv").write_text("\n".join(lines), encoding="utf-8-sig")
    import_zones(spark, f"{tmp_path}/lookup.csv", [9, 1, 9], str(tmp_path))
    assert sorted(read_input(spark, str(tmp_path), "zones").collect()) == [
        (1, None, None, True),
        (4, ' A, "b"\nü ', "N/A", False),
        (7, None, None, False),
        (9, "C:\\", "NULL", True),
    ]


@pytest.mark.parametrize("second_id", ["", "1.5", "x", "01"])
def test_import_zones_rejects_invalid_or_duplicate_id(spark, tmp_path, second_id):
    (tmp_path / "lookup.csv").write_text(
        f"LocationID,Borough,Zone\n1,a,b\n{second_id},c,d\n"
    )
    with pytest.raises(ValueError, match="a zone id"):
        import_zones(spark, f"{tmp_path}/lookup.csv", [])


def test_reads_return_previous_version_until_new_version_commits(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, path)
    versions.write_table(spark.range(3), path)
    with pytest.raises(ConnectionError), versions.new_version(
        spark, path
    ) as version_path:
        spark.range(100).write.parquet(version_path)
        raise ConnectionError
    assert versions.read_table(spark, path).count() == 3
    versions.write_table(spark.range(5), path)
    assert versions.read_table(spark, path).count() == 5


def test_silver_layer_rerun_is_idempotent_and_deletes_no_files(spark, tmp_path):
    rows = [made_up.make_trip()] * 2 + [
        made_up.make_trip(datetime(2023, 5, 1)),
        made_up.make_trip(seconds=0),
    ]
    data_dir = made_up.write_tables(tmp_path, {"trips": made_up.table("trips", rows)})
    silver_layer(spark, data_dir, data_dir)
    first_run_files = set(Path(data_dir).rglob("*"))
    silver_layer(spark, data_dir, data_dir)
    assert first_run_files < set(Path(data_dir).rglob("*"))
    assert versions.read_table(spark, f"{data_dir}/silver").count() == 2
    assert read_report(spark, data_dir) == {"n_raw": 4, "n_clean": 2, "pct_dropped": 50}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table 'zones'"):
        read_input(spark, str(tmp_path), "zones")
