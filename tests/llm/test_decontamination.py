"""Tests for fuzzy benchmark matching against a dynamic programming edit distance reference. All items are synthetic."""

from random import Random

import pytest

from plantcast.llm import jobs
from plantcast.llm.decontamination import (
    find_best_substring_match,
    contamination_report,
    drop_contaminated,
)
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.samples import make_documents, make_distinct_words, sample_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_closest_match(pattern, text):
    distances = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        previous, distances = distances, [0]
        for row, pattern_word in enumerate(pattern):
            distances.append(
                min(
                    previous[row] + (pattern_word != word),
                    previous[row + 1] + 1,
                    distances[-1] + 1,
                )
            )
        best = min(best, (distances[-1], end))
    return best


def test_bit_parallel_distance_matches_reference_including_patterns_over_64_words():
    rng = Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices("abc", k=rng.randrange(min_length, 100))
            for min_length in (1, 0)
        )
        assert find_best_substring_match(pattern, text) == reference_closest_match(
            pattern, text
        )


@pytest.mark.parametrize(
    "error_percent, block_bytes", [(0, 10**6), (20, 700), (45, 10**6)]
)
def test_finds_all_matches_within_edit_distance_threshold(
    spark, error_percent, block_bytes
):
    rng = Random(error_percent)
    items = [rng.choices("abc", k=rng.randrange(1, 25)) for _ in range(20)]
    texts = [rng.choices("abc", k=rng.randrange(90)) for _ in range(50)]
    expected = []
    for doc_id, text in enumerate(texts):
        candidates = [
            (item_id, *reference_closest_match(item, text))
            for item_id, item in enumerate(items)
        ]
        within_threshold = [
            match
            for match in candidates
            if match[1] <= len(items[match[0]]) * error_percent // 100
        ]
        matches = [
            dict(zip(("item_id", "distance", "end_word"), match))
            for match in within_threshold
        ]
        expected.append(
            {"doc_id": doc_id, "contaminated": bool(matches), "matches": matches}
        )
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    report = contamination_report(
        make_documents(spark, docs),
        table(spark, benchmark, ITEM_SCHEMA),
        error_percent,
        block_bytes,
    )
    assert_same_rows(report, expected)


def test_matching_ignores_case_and_punctuation(spark):
    benchmark = table(
        spark,
        [("q1", "Où est l'école? It is near the old mill.")],
        "item_id string, text string",
    )
    docs = make_documents(
        spark,
        [
            (1, "Quiz:\n«OÙ EST L’ÉCOLE»—it\xa0is near… the (old) mill"),
            (2, "It is near the old mill."),
        ],
    )
    matches_by_doc = {
        row["doc_id"]: row["matches"]
        for row in collect_rows(contamination_report(docs, benchmark))
    }
    assert matches_by_doc == {
        1: [{"item_id": "q1", "distance": 0, "end_word": 11}],
        2: [],
    }


def test_drops_edge_case_rows_by_text_rather_than_id(spark, docs, corpus):
    suffix = " ".join(make_distinct_words("long", 30_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, make_distinct_words("left", 20)),
        (4, suffix),
        (4, suffix),
        (5, "again " * 30),
    ]
    clean_docs = drop_contaminated(docs, table(spark, items, ITEM_SCHEMA))
    assert clean_docs.schema == docs.schema
    expected = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in corpus
        if not (text or "").startswith(("left", "long", "again"))
    ]
    assert len(expected) == len(corpus) - 4
    assert_same_rows(clean_docs.select("doc_id", "text"), expected)


def test_empty_tables(spark, docs, corpus):
    assert contamination_report(
        make_documents(spark, []), table(spark, [(1, "some item")], ITEM_SCHEMA)
    ).isEmpty()
    assert contamination_report(docs, table(spark, [], ITEM_SCHEMA)).filter(
        "NOT contaminated"
    ).count() == len(corpus)


def test_job_flags_only_documents_containing_a_benchmark_item(spark, sample_root):
    sample_dir = sample_root / "sf0.01"
    items = [item["text"] for item in sample_rows(sample_dir, "benchmark")]
    expected_ids = {
        row["doc_id"]
        for row in sample_rows(sample_dir, "documents")
        if any(item in row["text"] for item in items)
    }
    report = collect_rows(jobs.benchmark_contamination(spark, str(sample_dir)))
    assert (
        expected_ids
        and {row["doc_id"] for row in report if row["contaminated"]} == expected_ids
    )
