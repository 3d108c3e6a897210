"""Manage a job's output directory and metrics report."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stratafold.cluster import new_shared_path, run_concurrently, materialize
from stratafold.sources import filesystem, versions

log = logging.getLogger(__name__)


class JobOutput:
    """Writes a job's tables under one directory and collects the metrics for its report."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.figures: dict[str, Any] = {}

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table and return the materialized DataFrame."""
        return versions.write_table(df, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write tables concurrently and return the materialized DataFrames by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    @contextmanager
    def publishing(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Write a table, yield it for validation and publish it only if the block succeeds."""
        with versions.new_version(self.spark, self.path(name)) as version_dir:
            yield materialize(df, version_dir)

    def report(self, **metrics: Any) -> None:
        """Log metrics and record them for ``report.json``."""
        for name, value in metrics.items():
            log.info("%s: %s", name, value)
        self.figures.update(metrics)

    def report_table(self, name: str, summary: DataFrame) -> list[dict[str, Any]]:
        """Collect, report and return a small summary (one row per stratum, fold or class)."""
        rows = [row.asDict() for row in summary.collect()]
        self.report(**{name: rows})
        return rows

    def save_report(self) -> None:
        """Write the metrics recorded so far as a new version of ``report``."""
        content = json.dumps(self.figures, indent=2, default=str)
        with versions.new_version(self.spark, self.path("report")) as version_dir:
            filesystem.write_text(self.spark, f"{version_dir}/report.json", content)


@contextmanager
def job_output(
    spark: SparkSession, job: str, folder: str | None = None
) -> Iterator[JobOutput]:
    """Yield a job's output, by default in a new shared directory. Saves the report on success."""
    output = JobOutput(spark, folder or new_shared_path(spark, job))
    log.info("%s writes to %s", job, output.folder)
    yield output
    if output.figures:
        output.save_report()


def read_report(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metrics of the last successful job in an output directory."""
    version_dir = versions.require_version(spark, f"{folder}/report")
    return json.loads(filesystem.read_text(spark, f"{version_dir}/report.json"))
