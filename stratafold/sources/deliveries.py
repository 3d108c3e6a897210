"""Find and read monthly trip files, named ``<source>_tripdata_<year>-<month>.parquet``.

Each is a single file or a directory of part files. Source and month come only from the name.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import run_concurrently
from stratafold.operators.layout import conform_to_schema, union_all
from stratafold.sources import filesystem
from stratafold.sources.tables import TRIP_SCHEMA

_FILE_NAME_PATTERN = re.compile(
    r"(?P<source>[A-Za-z]\w*)_tripdata_(?P<year>\d{4})-(?P<month>-?\d+)\.parquet"
)


@dataclass(frozen=True)
class MonthlyFile:
    """A file holding one month of trips from one source."""

    path: str
    source: str
    month: int


def format_monthly_file_name(source: str, year: int, month: int) -> str:
    """Return the expected file name for a source, year and month."""
    return f"{source}_tripdata_{year}-{month:02d}.parquet"


def find_monthly_files(
    spark: SparkSession,
    search_dirs: Sequence[str],
    year: int,
    months: Collection[int] | None = None,
) -> list[MonthlyFile]:
    """List the year's files in the first directory with any, optionally filtered by ``months``."""
    for directory in search_dirs:
        matches = map(
            _FILE_NAME_PATTERN.fullmatch, filesystem.list_names(spark, directory)
        )
        year_files = [
            MonthlyFile(f"{directory}/{match[0]}", match["source"], int(match["month"]))
            for match in matches
            if match and int(match["year"]) == year
        ]
        if year_files:
            selected_files = [
                file for file in year_files if months is None or file.month in months
            ]
            if not selected_files:
                raise FileNotFoundError(
                    f"no trip files of months {sorted(months)} in {directory}"
                )
            return selected_files
    raise FileNotFoundError(f"no trip files of {year} in any of {list(search_dirs)}")


def read_monthly_files(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read and union the files, conforming them to the trip schema and adding ``source``.

    Each file is read with its own schema because Parquet schema merging fails on a column that is
    an integer in one month and a double in the next.
    """

    def read_file(file: MonthlyFile) -> DataFrame:
        return conform_to_schema(
            spark.read.parquet(file.path), TRIP_SCHEMA
        ).withColumns({"file_month": F.lit(file.month), "source": F.lit(file.source)})

    return union_all(
        run_concurrently(spark, [partial(read_file, file) for file in files])
    )
