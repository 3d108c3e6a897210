"""Test that archives round-trip and are standard WARC files that other readers can parse."""

import base64
import gzip
import hashlib

import pyarrow.parquet as pq
import pytest

from stratafold.llm import warc
from stratafold.llm.queries import warc_round_trip
from tests.llm import made_up

PAGES = [
    (1, "https://a.example/1", "<p>same</p>"),
    (7, "https://a.example/7", "<p>same</p>"),
    (7, "https://a.example/7", "<p>same</p>"),
    (3, "https://a.example/é\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "https://a.example/no-id", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "https://b.example/",
        "😀\r\n\r\nWARC/1.1\r\n\x00" + made_up.make_text(50_000, 1),
    ),
    *((i, f"https://c.example/{i}", "<p>a hot page</p>") for i in range(100, 300)),
]
ORIGINALS = {1: 7, 3: 7, 4: 5} | dict.fromkeys(range(100, 299), 299)


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def pages(spark, rows):
    df = made_up.table(spark, rows, "page_id long, url string, html string")
    return made_up.with_clashing_columns(df)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def index(spark, folder):
    return warc.write_archive(pages(spark, PAGES), str(folder))


def test_edge_case_pages_round_trip(index):
    def build_expected_row(page_id, url, html):
        record_type = "revisit" if page_id in ORIGINALS else "response"
        return (
            page_id,
            url,
            record_type,
            ORIGINALS.get(page_id),
            sha1(html),
            (html or "").encode(),
        )

    actual = map(tuple, warc.read_pages(index, index).collect())
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*page) for page in PAGES), key=str
    )


def test_filtered_read_resolves_revisits_against_full_index(index):
    filtered_index = index.filter("url = 'https://a.example/1'")
    assert warc.read_records(filtered_index).select(
        "refers_to", "payload"
    ).collect() == [(7, None)]
    assert warc.read_pages(filtered_index, index).select("payload").collect() == [
        (b"<p>same</p>",)
    ]


def test_files_can_be_read_sequentially(index, folder):
    records = []
    for path in (folder / "records").iterdir():
        with gzip.open(path) as file:
            while version := file.readline():
                lines = iter(file.readline, b"\r\n")
                headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
                file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append(headers)
    response_ids = [
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    ]
    referenced_ids = [
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    ]
    assert (len(referenced_ids), len(response_ids)) == (
        len(ORIGINALS),
        len(PAGES) - len(ORIGINALS),
    )
    assert set(referenced_ids) < set(response_ids)


def test_index_record_mismatch_raises(index):
    corrupt_index = index.filter("page_id = 5").withColumn(
        "page_id", index["page_id"] + 1
    )
    with pytest.raises(Exception, match="another record"):
        warc.read_records(corrupt_index).collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    offsets = [0, 10, 25, 100, 110, 120, 130, 140]
    entries = (
        {"offset": offset, "length": 10, "payload_bytes": 0} for offset in offsets
    )
    requests = warc.RangeReadOptions(max_gap=5, max_bytes=40).coalesce(entries)
    actual = [[entry["offset"] for entry in request] for request in requests]
    assert actual == [[0, 10, 25], [100, 110, 120, 130], [140]]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    index = warc.write_archive(
        pages(spark, PAGES[:7]), str(tmp_path), min_revisit_bytes=1
    )
    assert {
        row.page_id for row in index.filter("record_type = 'revisit'").collect()
    } == {1, 3}


def test_empty_input(spark, tmp_path):
    index = warc.write_archive(pages(spark, []), str(tmp_path))
    assert warc.read_pages(index, index).collect() == []


def test_query_returns_every_page(spark, tiny_dir):
    input_rows = pq.read_table(f"{tiny_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], len(page["html"].encode()), sha1(page["html"]))
        for page in input_rows
    ]
    assert sorted(
        row[:3] for row in warc_round_trip(spark, tiny_dir).collect()
    ) == sorted(expected)


def test_converts_hadoop_uri_schemes_to_arrow_schemes():
    # The bucket and host are placeholders.
    assert warc.to_arrow_uri("s3a://made-up/s3a://x") == "s3://made-up/s3a://x"
    assert warc.to_arrow_uri("hdfs://made-up:8020/x") == "hdfs://made-up:8020/x"
