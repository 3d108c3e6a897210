"""Indexed WARC archives: filter the index first, then fetch the selected records by byte range.

An archive is a folder with ``records/*.warc.gz`` and a Parquet ``index``. Executors open the files
with Arrow's file systems, so the folder may be local, on HDFS or in an object store. Each task
attempt writes uniquely named files, and Spark commits the index rows of only one attempt per task.
Orphaned files from a lost executor are therefore never indexed or read.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.cluster import get_parallelism, checkpoint
from stratafold.llm import warc_records
from stratafold.llm.frames import count_and_broadcast_if_small, prepare_for_skew_join
from stratafold.llm.warc_records import RESPONSE, REVISIT, WarcRecord
from stratafold.llm.workers import to_record_batch, iter_chunk_slices, map_partitions
from stratafold.sources import filesystem

_PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string"
_INDEX_SCHEMA = (
    f"{_PAGE_SCHEMA}, payload_bytes long, file string, offset long, length long"
)
_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("payload_bytes", pa.int64()),
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]


@dataclass(frozen=True)
class RangeReadOptions:
    """Limits for coalescing nearby records into a single range request.

    A request reads across gaps of up to ``max_gap`` unneeded bytes. It ends once its byte range or
    the estimated decompressed size of its records reaches ``max_bytes``.
    """

    max_gap: int = 64 << 10
    max_bytes: int = 8 << 20

    def coalesce(self, entries: Iterator[dict]) -> Iterator[list[dict]]:
        """Group the index entries of one file, sorted by offset, into range requests."""
        request: list[dict] = []
        end = decompressed_bytes = 0
        for entry in entries:
            if request and (
                entry["offset"] - end > self.max_gap
                or max(end - request[0]["offset"], decompressed_bytes) >= self.max_bytes
            ):
                yield request
                request, decompressed_bytes = [], 0
            request.append(entry)
            end = entry["offset"] + entry["length"]
            decompressed_bytes += entry["length"] + entry["payload_bytes"]
        if request:
            yield request


def write_archive(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. A null ``html`` is an empty
    payload. A row with a null id is always a response, and duplicate rows each get a record. Fails
    if ``folder`` already has an index.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    # Deduplicate on SHA-256, because SHA-1 digests can collide.
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("smallest"))
        .filter("smallest < original")
    )
    records = hashed.join(
        count_and_broadcast_if_small(checkpoint(originals)), "content", "left"
    ).selectExpr(
        "page_id",
        "url",
        "IF(page_id < original, original, NULL) AS refers_to",
        "payload",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_files, _get_records_dir(spark, folder), date, uuid.uuid4(), file_bytes
    )
    map_partitions(records, write, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its page id, URL, type, digest and location."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.withColumn(
        "file", F.concat(F.lit(f"{_get_records_dir(spark, folder)}/"), "file")
    )


def read_records(
    selected: DataFrame, reads: RangeReadOptions = RangeReadOptions()
) -> DataFrame:
    """Read the records for the selected index rows as stored, so revisits have no ``payload``.

    Rows are range-partitioned and sorted by file and offset, which balances partitions regardless
    of file sizes. Raises an error if a record is corrupt or does not match its index entry.
    """
    sort_keys = ("file", "offset", "page_id")
    partitioned = selected.repartitionByRange(
        get_parallelism(selected.sparkSession), *sort_keys
    )
    fetch = partial(_fetch_records, reads)
    return map_partitions(
        partitioned.sortWithinPartitions(*sort_keys),
        fetch,
        f"{_PAGE_SCHEMA}, payload binary",
    )


def read_pages(
    selected: DataFrame, index: DataFrame, reads: RangeReadOptions = RangeReadOptions()
) -> DataFrame:
    """Like :func:`read_records`, but resolve revisits to their response payloads via ``index``."""
    is_response = F.col("record_type") == RESPONSE
    revisits = checkpoint(read_records(selected.filter(~is_response), reads))
    response_locations = index.filter(is_response).selectExpr(
        "page_id AS refers_to",
        "payload_digest",
        "payload_bytes",
        "file",
        "offset",
        "length",
    )
    join_keys = ["refers_to", "payload_digest"]
    resolved = revisits.select("page_id", "url", *join_keys).join(
        prepare_for_skew_join(response_locations.dropDuplicates(join_keys)),
        join_keys,
        "left",
    )
    entries = selected.filter(is_response).select(*resolved.columns).union(resolved)
    return read_records(entries, reads)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for Arrow, which uses ``s3://`` for all of Hadoop's S3 schemes."""
    return re.sub("^s3[an]://", "s3://", uri)


def _get_records_dir(spark: SparkSession, folder: str) -> str:
    return filesystem.qualify_path(spark, f"{folder}/records")


def _write_files(
    folder: str,
    date: str,
    archive_id: uuid.UUID,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one task's pages, rolling files over at ``file_bytes``, and yield their index rows."""
    fs, path = pyarrow.fs.FileSystem.from_uri(to_arrow_uri(folder))
    chunks = (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["payload"])
    )
    for first_chunk in chunks:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as file:
            offset = file.write(warc_records.build_warcinfo_member(file_name, date))
            for chunk in itertools.chain([first_chunk], chunks):
                entries = []
                for page_id, url, refers_to, payload in zip(
                    *chunk.to_pydict().values()
                ):
                    kind = RESPONSE if refers_to is None else REVISIT
                    record = WarcRecord(
                        page_id, kind, refers_to, warc_records.digest(payload), payload
                    )
                    length = file.write(
                        warc_records.build_page_member(record, url, date, archive_id)
                    )
                    location = (len(payload), file_name, offset, length)
                    entries.append(
                        (
                            page_id,
                            url,
                            kind,
                            refers_to,
                            record.payload_digest,
                            *location,
                        )
                    )
                    offset += length
                yield to_record_batch(entries, _PAGE_FIELDS + _LOCATION_FIELDS)
                if offset >= file_bytes:
                    break


def _fetch_records(
    reads: RangeReadOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records for sorted index entries, opening each file once."""
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for uri, file_entries in itertools.groupby(entries, lambda entry: entry["file"]):
        if uri is None:
            raise ValueError(
                f"the index lacks the response to page {next(file_entries)['page_id']}"
            )
        fs, path = pyarrow.fs.FileSystem.from_uri(to_arrow_uri(uri))
        with fs.open_input_file(path) as file:
            for request in reads.coalesce(file_entries):
                start, end = (
                    request[0]["offset"],
                    request[-1]["offset"] + request[-1]["length"],
                )
                data = memoryview(file.read_at(end - start, start))
                rows = [
                    _parse_page_row(e, data[e["offset"] - start :][: e["length"]])
                    for e in request
                ]
                yield to_record_batch(rows, [*_PAGE_FIELDS, ("payload", pa.binary())])


def _parse_page_row(entry: dict, member: memoryview) -> tuple:
    """Parse and validate an entry's record. Another page's response is returned as a revisit."""
    page_id, kind, refers_to, digest, payload = warc_records.parse_member(member)
    if digest != entry["payload_digest"] or page_id not in (
        entry["page_id"],
        entry["refers_to"],
    ):
        raise ValueError(
            f"{entry['file']} has another record at {entry['offset']} than its index"
        )
    if page_id != entry["page_id"]:
        return entry["page_id"], entry["url"], REVISIT, page_id, digest, payload
    return (
        page_id,
        entry["url"],
        kind,
        refers_to,
        digest,
        payload if kind == RESPONSE else None,
    )
