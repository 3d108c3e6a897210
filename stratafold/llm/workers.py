"""Helpers for running this package's Arrow functions on executors in size-bounded chunks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import new_shared_path
from stratafold.sources import filesystem

# Bytes of text that a worker processes at once. Its working memory is a few dozen times this.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, once per application, so that they need not install it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = f"{new_shared_path(spark, 'code')}.zip"
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library, and lower the Arrow batch size unless it is already configured.

    Several copies of each batch are held off-heap, and Spark's default size is 64 MB.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * CHUNK_BYTES)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` bytes or list items each. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``compute`` in chunks sized by its first (text) column."""
    _prepare_session(spark)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(columns[0]):
                yield compute(*(column[chunk] for column in columns))

    return F.arrow_udf(apply, returns)


def map_text_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Map each chunk of a DataFrame, sized by its text ``column``, to any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch[column])
        )

    return map_partitions(rows, apply, schema)


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each non-empty Arrow batch of a DataFrame to any number of rows."""
    return map_partitions(
        rows, lambda batches: map(compute, filter(len, batches)), schema
    )


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition of a DataFrame through ``compute``."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(compute, schema)


def to_record_batch(
    rows: list[tuple], fields: list[tuple[str, pa.DataType]]
) -> pa.RecordBatch:
    """Convert tuples to a record batch with the given fields."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
