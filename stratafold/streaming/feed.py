"""A Parquet file stream source with append and upsert sinks.

Both sinks provide exactly-once semantics across job restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratafold.sources import versions


@dataclass(frozen=True)
class Feed:
    """Source directory, checkpoint location and trigger settings for a file stream.

    With an ``interval`` such as ``"1 minute"`` the job runs indefinitely. Without one it processes
    the available files in micro-batches of at most ``files_per_batch`` files, then stops.

    The job tracks every file name so that no file is skipped because of its age. This costs a few
    hundred bytes per file; start a new stream for each year.
    """

    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source directory recursively as a streaming DataFrame."""
        return (
            spark.readStream.schema(schema)
            .options(maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True)
            # Moved files keep their original modification time and must not be skipped as too old.
            .options(maxFileAge="36500d")
            .parquet(self.folder)
        )

    def append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Start appending ``df`` to a table. Read it with ``spark.read.parquet``."""
        return self._writer(df).format("parquet").start(table)

    def keep_current(
        self, agg_df: DataFrame, keys: Sequence[str], table: str
    ) -> StreamingQuery:
        """Start upserting a streaming aggregate into a table. Read it with ``read_table``."""
        upserter = UpsertWriter(agg_df.sparkSession, keys, table)
        writer = self._writer(agg_df).outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: upserter.apply(batch_df)).start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


class UpsertWriter:
    """Upserts micro-batches into a versioned aggregate table. Must be the table's only writer.

    Versions are listed once and then tracked in memory, so the cost of a batch does not grow with
    the number of previous batches.
    """

    def __init__(self, spark: SparkSession, keys: Sequence[str], table: str) -> None:
        self._keys = list(keys)
        self._current = versions.current_version(spark, table)
        self._next_versions = versions.iter_next_version_paths(spark, table)

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key and publish the result as a new table version.

        Rows hold totals rather than increments, so replaying a batch is idempotent.
        """
        spark = updates_df.sparkSession
        merged_df = updates_df
        if self._current:
            existing_df = spark.read.schema(updates_df.schema).parquet(self._current)
            combined_df = updates_df.selectExpr("*", "1 AS _is_new").union(
                existing_df.selectExpr("*", "0")
            )
            value_columns = (
                name for name in updates_df.columns if name not in self._keys
            )
            latest_values = (
                F.max_by(name, "_is_new").alias(name) for name in value_columns
            )
            merged_df = (
                combined_df.groupBy(*self._keys)
                .agg(*latest_values)
                .select(*updates_df.columns)
            )
        version_path = next(self._next_versions)
        merged_df.write.parquet(version_path)
        versions.publish(spark, version_path)
        self._current = version_path


def create_aggregation_session(
    spark: SparkSession, state_partitions: int = 4
) -> SparkSession:
    """Copy a session for use in a streaming aggregation, leaving the original unchanged.

    Rows are partially aggregated before the shuffle, so the state is as small as the aggregate
    table and needs few partitions regardless of cluster size.
    """
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        is_session_conf = session.conf.isModifiable(name) or not name.startswith(
            "spark."
        )
        if is_session_conf and defaults.get(name) != value:
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session
