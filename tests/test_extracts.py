"""Tests for CSV exports read from an object table or directory tree, against a character-level reference parser."""

import math
import random
from pathlib import Path

import pytest

from plantcast.plans import ingestion
from plantcast.schema import QUANTITY, RECORD_COLUMNS, SchemaError
from plantcast.sources.bucket import (
    ingest_bucket,
    list_exports,
    read_bucket,
    read_exports,
)
from plantcast.sources.extracts import Extracts, store_validated
from plantcast.sources.large_files import inspect_lines
from plantcast.sources.tables import read_table
from plantcast.storage.scratch import materialize
from plantcast.storage.versions import VersionedFolder
from tests import brute_force, odd_rows
from tests.helpers import (
    assert_same_rows,
    column_values,
    query,
    settings,
    run_named_query,
    table,
)


@pytest.fixture
def files(duck):
    return query(duck, "SELECT * FROM extract_files")


def write_files(root: str, contents: dict[str, str | None]) -> None:
    """Write files under `root`. A content of None writes invalid UTF-8 bytes."""
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"org\n\xff" * 999 if content is None else content.encode())


def assert_matches_brute_force(extracts: Extracts, files: list[dict]) -> None:
    statuses = [
        {
            "object_name": file["object_name"],
            "status": brute_force.inspect_file(file)[0],
        }
        for file in files
    ]
    assert_same_rows(
        extracts.skipped(),
        [row for row in statuses if row["status"] not in ("ok", "ignored")],
    )
    assert_same_rows(extracts.records(), brute_force.text_records(files))


def test_audit(spark, data_dir, files):
    expected = []
    for file in files:
        status, header, records = brute_force.inspect_file(file)
        short_count = sum(len(fields) < len(header) for fields in records)
        counts = {
            "header_fields": len(header),
            "records": len(records),
            "short_records": short_count,
        }
        counts = counts if status == "ok" else dict.fromkeys(counts)
        expected.append(
            {"object_name": file["object_name"], "status": status, **counts}
        )
    assert {row["status"] for row in expected} == {
        "ok",
        "ignored",
        "unreadable",
        "empty",
        "malformed",
    }
    assert_same_rows(ingestion.extract_file_audit(spark, data_dir), expected)


def test_header_layouts(spark, data_dir, files):
    inspected = [(file, *brute_force.inspect_file(file)) for file in files]
    loaded = [
        file
        | {"layout": ",".join(header), "names": set(header), "records": len(records)}
        for file, status, header, records in inspected
        if status == "ok"
    ]
    expected = [
        {
            "layout": layout,
            "files": len(group),
            "records": sum(file["records"] for file in group),
            "first_seen": min(file["modified_at"] for file in group),
            "last_seen": max(file["modified_at"] for file in group),
            "missing_columns": ",".join(
                sorted(set(RECORD_COLUMNS) - group[0]["names"])
            ),
            "extra_columns": ",".join(sorted(group[0]["names"] - set(RECORD_COLUMNS))),
        }
        for (layout,), group in brute_force.group_by(loaded, "layout").items()
    ]
    assert_same_rows(ingestion.extract_header_drift(spark, data_dir), expected)


def test_validation(spark, data_dir, files):
    assert_same_rows(
        ingestion.validate_extract_records(spark, data_dir),
        brute_force.validated_records(files),
    )


def test_first_attributes_follow_file_order(spark, data_dir, files):
    rows = [
        row
        for row in brute_force.valid_records(files)
        if row["org"] is not None and (row[QUANTITY] or 0) > 0
    ]
    for row in rows:
        row["cn_2"] = [*(row["category_name"] or "").split("."), None][1]
        row |= {
            name: "NA" if row[name] is None else row[name].upper().strip()
            for name in ("item_code", "cn_2", "uom")
        }
    expected = [
        min(group, key=lambda row: (row["object_name"], row["record_no"]))
        | {"records": len(group)}
        for group in brute_force.group_by(rows, "org", "item_code").values()
    ]
    result = ingestion.first_attributes_in_file_order(spark, data_dir)
    assert_same_rows(result, brute_force.select_columns(expected, *result.columns))


def test_consolidation(spark, data_dir, duck, files):
    table_rows = query(duck, "SELECT * FROM purchase_records")
    sources = {
        "in_table": [
            row if math.isfinite(row[QUANTITY] or 0) else row | {QUANTITY: None}
            for row in table_rows
        ],
        "in_files": brute_force.valid_records(files),
        "in_feed": run_named_query(duck, "stream_feed_ingest"),
    }
    distinct_by_source = {
        flag: set(brute_force.group_by(rows, *RECORD_COLUMNS))
        for flag, rows in sources.items()
    }
    expected = [
        dict(zip(RECORD_COLUMNS, values))
        | {flag: values in records for flag, records in distinct_by_source.items()}
        for values in set.union(*distinct_by_source.values())
    ]
    assert_same_rows(ingestion.consolidate_sources(spark, data_dir), expected)


def test_chunking_long_files_preserves_records(spark, data_dir):
    extracts = Extracts.of(read_table(spark, data_dir, "extract_files"))
    assert_same_rows(extracts.fields(chunk_records=2), extracts.fields())


@pytest.mark.parametrize("max_whole_bytes", [10**9, 2000])
def test_directory_tree_matches_object_table(spark, folder, files, max_whole_bytes):
    bucket = folder / "a bucket"
    write_files(bucket.path, {file["object_name"]: file["content"] for file in files})
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "50000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_matches_brute_force(
            read_bucket(bucket, max_whole_bytes=max_whole_bytes), files
        )


@pytest.mark.parametrize("block_lines", [1, 3])
def test_record_boundaries_are_detected_across_line_blocks(spark, block_lines):
    rng = random.Random(block_lines)
    texts = [
        (odd_rows.random_csv(rng) + odd_rows.random_csv(rng)) for _ in range(400)
    ] + ["\n", "\r\n\r"]
    texts = [text.replace("\N{BYTE ORDER MARK}", "") for text in texts]
    files = [
        {"object_name": f"demand/{i}.csv", "content": text + "\n"}
        for i, text in enumerate(texts)
    ]
    lines = [
        (file["object_name"], line_id // 4, line_id, line)
        for file, text in zip(files, texts)
        for line_id, line in enumerate(text.split("\n"))
    ]
    lines = table(
        spark, lines, "object_name string, split bigint, line_id bigint, line string"
    )
    assert_matches_brute_force(
        Extracts(inspect_lines(lines, "demand/", block_lines)), files
    )


def test_ingestion_reports_bad_files_and_quarantines_bad_records(folder):
    content = f"{odd_rows.HEADER}\nP,007,2024-01-01,1\nP,007,2024-02-30,1\nP,007,2024-01-01,tbd\n"
    write_files(
        folder.path,
        {"in/demand/a.csv": content, "in/demand/b.csv": "", "in/demand/c.txt": content},
    )
    valid_df = store_validated(ingest_bucket(folder / "in", folder), folder)
    assert column_values(valid_df, "item_code") == ["007"]
    assert VersionedFolder(folder / "skipped_files").read().collect() == [
        ("demand/b.csv", "empty")
    ]
    invalid_df = (
        VersionedFolder(folder / "invalid_records")
        .read()
        .select("collection_date", QUANTITY, "problem")
    )
    assert sorted(invalid_df.collect()) == [
        ("2024-01-01", "tbd", "bad_quantity"),
        ("2024-02-30", "1", "bad_date"),
    ]


def test_ingestion_fails_without_a_usable_file_or_a_required_column(folder):
    header_without_uom = odd_rows.HEADER.replace("uom", "unit")
    write_files(
        folder.path,
        {"broken/demand/a.csv": 'org\n"P', "thin/demand/a.csv": header_without_uom},
    )
    for bucket in ("absent", "broken"):
        with pytest.raises(RuntimeError, match="exports is usable"):
            ingest_bucket(folder / bucket, folder / "out")
    with pytest.raises(SchemaError, match="columns: uom$"):
        ingest_bucket(folder / "thin", folder / "out")
    assert not (folder / "out" / "text_records").exists()


@pytest.mark.parametrize("max_whole_bytes", [10**9, 40])
def test_reads_hidden_files_and_paths_with_special_characters(folder, max_whole_bytes):
    names = [
        "a",
        "_b",
        ".c",
        "_late/d",
        "e 10:30",
        ".x/[1] 5%/*é",
        "f.csv/g",
        *(f"wide/{n}/h" for n in range(260)),
    ]
    content = (
        '\N{BYTE ORDER MARK}"line\nbreak",org\r\n1,"a\nb"\r\n'
        + "long" * 20
        + ",c\n\n3,d"
    )
    files = [
        {"object_name": f"demand/{name}.csv", "content": content} for name in names
    ]
    write_files(folder.path, {file["object_name"]: content for file in files})
    assert_matches_brute_force(
        read_bucket(folder, max_whole_bytes=max_whole_bytes), files
    )


@pytest.mark.parametrize("max_whole_bytes", [10**9, 400])
def test_skips_files_truncated_or_deleted_after_listing(
    folder, tmp_path, max_whole_bytes
):
    write_files(
        folder.path,
        {
            f"demand/{name}.csv": "org\n" + "EAST\n" * 200
            for name in ("cut", "gone", "whole")
        },
    )
    listing_df = materialize(list_exports(folder))
    (tmp_path / "demand" / "gone.csv").unlink()
    (tmp_path / "demand" / "cut.csv").write_text("org\n" + "EAST\n" * 100)
    extracts = read_exports(folder, listing_df, "demand/", max_whole_bytes)
    assert sorted(extracts.skipped().collect()) == [
        ("demand/cut.csv", "unreadable"),
        ("demand/gone.csv", "unreadable"),
    ]
    assert (
        column_values(extracts.records(), "object_name") == ["demand/whole.csv"] * 200
    )
