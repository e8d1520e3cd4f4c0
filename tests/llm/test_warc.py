"""Tests for the WARC data source. All records are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantcast.llm import jobs, warc
from plantcast.llm.warc_format import CorruptArchiveError, serialize_record
from plantcast.llm.warc_source import (
    HEADER_SCHEMA,
    RECORD_SCHEMA,
    WarcReader,
    WarcWriter,
)
from tests.helpers import assert_same_rows, column_values, collect_rows, table
from tests.llm.samples import sample_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
EMBEDDED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def make_raw_warc_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length:{len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


CRAWL_RECORDS = [
    make_raw_warc_record(
        "warcinfo", b"software: test", "X-Note: folded\r\n  line", "X-Note: again"
    ),
    make_raw_warc_record(
        "request",
        b"GET / HTTP/1.1\r\n\r\n",
        "WARC-Target-URI: http://a.example/",
        "Content-Type: application/http",
    ),
    make_raw_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n",
        "WARC-Target-URI: http://a.example/",
        "Content-Type: application/http; msgtype=response",
    ),
    make_raw_warc_record(
        "resource",
        Random(0).randbytes(100_000),
        "WARC-Target-URI: https://b.example/x.bin",
    ),
    make_raw_warc_record("metadata", b""),
]


def read_in_process(path, schema=RECORD_SCHEMA, filters=(), **options):
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path), **options})
    assert not list(reader.pushFilters(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def reference_inventory(pages, min_revisit_bytes=0):
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (other[0] for other in pages if (other[2] or "") == (html or "")),
            key=lambda other_id: (other_id is not None, other_id),
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        expected.append(
            {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": canonical_id if is_revisit else None,
            }
        )
    return expected


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: gzip.compress(b"".join(records)),
    ],
)
def test_reads_third_party_archives(spark, tmp_path, pack):
    (tmp_path / "crawl.warc").write_bytes(pack(CRAWL_RECORDS))
    rows = read_in_process(tmp_path)
    assert [row["payload"] for row in rows] == [
        b"software: test",
        b"",
        b"abcde",
        Random(0).randbytes(100_000),
        b"",
    ]
    assert dict(rows[0]["headers"])["x_note"] == "folded line, again"
    assert [row["record_type"] for row in read_in_process(tmp_path, HEADER_SCHEMA)] == [
        row["record_type"] for row in rows
    ]


def test_header_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    unfiltered_df = table(spark, read_in_process(tmp_path), RECORD_SCHEMA)
    pushable_predicates = [
        "record_type IN ('response', 'resource') AND content_length > 100",
        "NOT target_uri LIKE 'https%' AND target_uri LIKE '%example%' AND record_type != 'request'",
        "target_uri IS NULL AND NOT content_length <=> 0",
    ]
    for predicate in [
        *pushable_predicates,
        "length(payload) = 5 OR record_type = 'metadata'",
    ]:
        filtered_df = warc.read_records(spark, str(tmp_path), predicate)
        assert (
            column_values(filtered_df, "record_type")
            == column_values(unfiltered_df.filter(predicate), "record_type")
            != []
        )
        n_filter_nodes = (
            filtered_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("Filter ")
        )
        assert n_filter_nodes == 1 + (predicate not in pushable_predicates)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    records_df = warc.read_records(spark, str(tmp_path), "record_type != 'metadata'")
    responses_df = records_df.filter("record_type = 'response'")
    large_df = records_df.filter("content_length > 50")
    assert (
        responses_df.count(),
        records_df.count(),
        responses_df.union(large_df).count(),
    ) == (1, 4, 3)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        serialize_record({"WARC-Type": "resource"}, Random(0).randbytes(100_000), 3)
    )
    corrupt_record[60_000:70_000] = bytes(10_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + serialize_record({"WARC-Type": "metadata"}, b"fine", 3)
    )
    assert [
        row["payload"]
        for row in read_in_process(
            tmp_path, filters=[api.EqualTo(("record_type",), "metadata")]
        )
    ] == [b"fine"]
    assert len(read_in_process(tmp_path, HEADER_SCHEMA)) == 2
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_in_process(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        CRAWL_RECORDS[0] + CRAWL_RECORDS[3][:5000],
        CRAWL_RECORDS[0] + b"junk\r\n\r\n",
        gzip.compress(CRAWL_RECORDS[0] + CRAWL_RECORDS[3])[:50_000],
    ],
    ids=["cut", "junk", "cut gzip"],
)
def test_corrupt_archive_raises_unless_skip_is_enabled(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    for schema in (RECORD_SCHEMA, HEADER_SCHEMA):
        with pytest.raises(CorruptArchiveError):
            read_in_process(tmp_path, schema)
    assert [
        row["record_type"] for row in read_in_process(tmp_path, on_damage="skip")
    ] == ["warcinfo"]


def test_packs_files_into_partitions_and_ignores_uncommitted_files(spark, tmp_path):
    for name, size in {
        "a.warc": 900,
        "b.warc.gz": 300,
        "c.warc": 200,
        "d.warc": 100,
        "e.warc.draft": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        StructType(), {"path": f"file://{tmp_path}", "partition_bytes": "500"}
    ).partitions()
    assert [
        [path.rpartition("/")[2][0] for path in partition.paths]
        for partition in partitions
    ] == [["a"], ["b", "c"], ["d"]]


@pytest.mark.parametrize("level, min_revisit_bytes", [(3, 0), ("none", 5)])
def test_edge_case_pages_round_trip(spark, tmp_path, level, min_revisit_bytes):
    pages = [
        (1, None, None),
        (2, "http://a.example/\r\nWARC-Type: x", ""),
        (3, "u", "é😀"),
        (9, "v", "é😀"),
        (None, "w", "é😀"),
    ]
    pages += [
        (4, "u", EMBEDDED_WARC_RECORD),
        (4, "u", EMBEDDED_WARC_RECORD),
        (-4, "u", EMBEDDED_WARC_RECORD),
        (5, "u", "long " * 600_000),
        (6, "u", "ab"),
        (7, "u", "ab"),
    ]
    name_collision_df = table(spark, pages, PAGE_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("payload", "content", "original")}
    )
    path = str(tmp_path / "new folder")
    warc.write_records(
        warc.build_page_records(name_collision_df, CAPTURE_TIME, min_revisit_bytes),
        path,
        compression_level=level,
        file_bytes=1000,
    )
    assert_same_rows(
        warc.page_inventory(spark, path), reference_inventory(pages, min_revisit_bytes)
    )

    archives = [file.read_bytes() for file in (tmp_path / "new folder").iterdir()]
    uncompressed = b"".join(
        archives if level == "none" else map(gzip.decompress, archives)
    )
    assert len(archives) > 2 and uncompressed.count(
        b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
    ) == len(pages)
    assert uncompressed.count("é😀".encode()) == 1


def test_only_committed_task_attempt_is_visible(spark, tmp_path):
    pages = [
        (page_id, f"https://example.com/{page_id}", f"page {page_id % 40}")
        for page_id in range(50)
    ]
    batches = (
        warc.build_page_records(table(spark, pages, PAGE_SCHEMA), CAPTURE_TIME)
        .toArrow()
        .to_batches(10)
    )
    writer = WarcWriter({"path": str(tmp_path), "file_bytes": "1"})

    def fail_after_first_batch():
        yield batches[0]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        writer.write(fail_after_first_batch())
    _ = writer.write(iter(batches))
    commit_message = writer.write(iter(batches))
    assert read_in_process(tmp_path) == []
    writer.commit([commit_message])
    assert len(commit_message.paths) == len(pages)
    assert_same_rows(
        warc.page_inventory(spark, str(tmp_path)), reference_inventory(pages)
    )


def test_empty_table_writes_empty_directory(spark, tmp_path):
    warc.write_records(
        warc.build_page_records(table(spark, [], PAGE_SCHEMA), CAPTURE_TIME),
        str(tmp_path / "none"),
    )
    assert collect_rows(warc.page_inventory(spark, str(tmp_path / "none"))) == []


def test_job_archives_every_sample_page(spark, corpus_dir):
    pages = [tuple(row.values()) for row in sample_rows(corpus_dir, "pages")]
    assert_same_rows(jobs.archived_pages(spark, corpus_dir), reference_inventory(pages))
