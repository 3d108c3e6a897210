"""Versioned outputs with atomic commits.

Each write goes to the next ``v000001``, ``v000002``, ... directory under the output path and is
committed once its ``_COMPLETE`` marker exists. Readers use the latest committed version, so a rerun
never duplicates rows and an interrupted job never exposes partial data. Nothing is deleted or
renamed, which also suits object stores; expire old versions with the store's retention rules. Each
output supports only one writer at a time.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stratafold.cluster import materialize
from stratafold.sources import filesystem

_COMMIT_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d{6,})")


def iter_next_version_paths(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over new version paths, numbered after all existing versions, committed or not."""
    next_number = max(_list_version_numbers(spark, path), default=0) + 1
    return (_version_path(path, number) for number in itertools.count(next_number))


def publish(spark: SparkSession, version_dir: str) -> None:
    """Write the commit marker that makes a fully written directory the current version."""
    filesystem.write_text(spark, f"{version_dir}/{_COMMIT_MARKER}", "")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version path and commit it if the block exits without an error."""
    version_dir = next(iter_next_version_paths(spark, path))
    yield version_dir
    publish(spark, version_dir)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    version_dirs = (
        _version_path(path, number)
        for number in reversed(_list_version_numbers(spark, path))
    )
    return next(
        (v for v in version_dirs if filesystem.exists(spark, f"{v}/{_COMMIT_MARKER}")),
        None,
    )


def require_version(spark: SparkSession, path: str) -> str:
    """Like :func:`current_version`, but raise ``FileNotFoundError`` if nothing is committed."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"nothing complete is stored at {path}")
    return version_dir


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table version under ``path`` and return the materialized DataFrame."""
    with new_version(df.sparkSession, path) as version_dir:
        return materialize(df, version_dir)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the table at ``path``."""
    return spark.read.parquet(require_version(spark, path))


def _version_path(path: str, number: int) -> str:
    return f"{path}/v{number:06d}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = (
        _VERSION_PATTERN.fullmatch(name) for name in filesystem.list_names(spark, path)
    )
    return sorted(int(match[1]) for match in matches if match)
