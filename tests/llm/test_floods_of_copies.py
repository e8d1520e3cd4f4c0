"""Data skew tests on a corpus dominated by duplicates of one text, using the non-broadcast code paths."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from plantcast.llm import substring_dedup, warc
from plantcast.llm.corpus import document_key
from plantcast.llm.simhash import near_duplicate_groups
from plantcast.operators import skew
from plantcast.storage.scratch import LOOKUP_BYTES_SETTING
from tests.helpers import LARGE_DATA_CONF, collect_rows, settings
from tests.llm.samples import (
    find_repeated_word_positions,
    make_documents,
    make_distinct_words,
)

COPIES = 400
TEXTS = [make_distinct_words("flood", 50)] * COPIES + [
    make_distinct_words(f"own{i}", 50) for i in range(100)
]


@pytest.fixture
def flooded(spark, monkeypatch):
    """Yield `TEXTS` as documents with IDs from 0. AQE is disabled so that only the operators can mitigate the skew."""
    for module in (skew, substring_dedup):
        monkeypatch.setattr(module, "PIECE_RECORDS", 10)
    with settings(
        spark,
        LARGE_DATA_CONF
        | {LOOKUP_BYTES_SETTING: "0", "spark.sql.adaptive.enabled": "false"},
    ):
        yield make_documents(spark, list(enumerate(TEXTS)))


def collect_and_assert_no_skew(df):
    rows = collect_rows(df.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 3
    return rows


def test_groups_duplicates_without_skew(flooded):
    groups = {
        row["doc_id"]: row["component_id"]
        for row in collect_and_assert_no_skew(near_duplicate_groups(flooded))
    }
    assert groups == {
        doc_id: 0 if doc_id < COPIES else doc_id for doc_id in range(len(TEXTS))
    }


def test_writes_and_resolves_warc_revisits_without_skew(spark, flooded, folder):
    pages = flooded.selectExpr(
        "doc_id AS page_id", "'https://example.com/' AS url", "text AS html"
    )
    records = warc.build_page_records(pages, datetime(2024, 6, 1, tzinfo=UTC))
    collect_and_assert_no_skew(records)
    warc.write_records(records, folder.uri)
    inventory = collect_and_assert_no_skew(warc.page_inventory(spark, folder.uri))
    actual = sorted((row["page_id"], row["refers_to"]) for row in inventory)
    assert actual == [
        (page_id, COPIES - 1 if page_id < COPIES - 1 else None)
        for page_id in range(len(TEXTS))
    ]


def test_substring_dedup_salts_skewed_passages(flooded):
    texts = flooded.select(document_key(flooded).alias("document"), "text")
    salt_counts = Counter(
        row["salt"]
        for row in collect_rows(
            substring_dedup._find_candidate_passages(texts, 35, spread_one_in=1024)
        )
    )
    assert max(salt_counts.values()) < salt_counts.total() / 10

    removed_counts = sorted(
        (row["doc_id"], row["n_removed"])
        for row in collect_rows(substring_dedup.remove_duplicate_substrings(flooded))
    )
    assert removed_counts == list(
        enumerate(map(len, find_repeated_word_positions(TEXTS, 35)))
    )
