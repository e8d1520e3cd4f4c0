"""Tests for the FM-index and word-level substring deduplication."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plantcast.llm import jobs, substring_dedup
from plantcast.llm.arrays import sizes_to_offsets
from plantcast.llm.corpus import document_key
from plantcast.llm.fm_index import FMIndex, WaveletTree
from plantcast.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings
from tests.llm.samples import (
    find_repeated_word_positions,
    make_documents,
    make_distinct_words,
    sample_rows,
    sha256,
    words,
)


def assert_removes_repeats(result_df, rows, window):
    expected = []
    for (doc_id, text), repeated_positions in zip(
        rows, find_repeated_word_positions([text for _, text in rows], window)
    ):
        starts = sorted(
            i for i in repeated_positions if i - 1 not in repeated_positions
        )
        ends = sorted(
            i + 1 for i in repeated_positions if i + 1 not in repeated_positions
        )
        removed_spans = [
            {"start": start, "end": end} for start, end in zip(starts, ends)
        ]
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in repeated_positions
        ]
        expected.append(
            {
                "doc_id": doc_id,
                "text": remaining_words,
                "removed": removed_spans,
                "n_removed": len(repeated_positions),
            }
        )
    assert_same_rows(
        [row | {"text": words(row["text"])} for row in collect_rows(result_df)],
        expected,
    )


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.5, 5000), return_inverse=True)[1]
    tree = WaveletTree(sequence)
    probs = np.bincount(sequence) / len(sequence)
    symbols = rng.integers(len(probs), size=500)
    positions = rng.integers(len(sequence) + 1, size=(2, 500))
    assert tree.rank(symbols, positions).tolist() == [
        [(sequence[:p] == s).sum() for s, p in zip(symbols, row)] for row in positions
    ]
    assert (
        tree.stored_bits / len(sequence)
        < -(probs * np.log2(probs)).sum() + 2
        < np.log2(len(probs))
    )


@pytest.mark.parametrize(
    "alphabet, min_count", [(1, 2), (2, 1), (2, 2), (3, 3), (9, 2)]
)
def test_matching_statistics_agree_with_brute_force(alphabet, min_count):
    rng = np.random.default_rng(alphabet)
    sequences = [rng.integers(1, alphabet + 1, rng.integers(25)) for _ in range(40)]
    indexed = sequences[:25]
    duplicate_mask = rng.random(25) < 0.2
    index = FMIndex(
        np.concatenate(indexed),
        sizes_to_offsets([len(seq) for seq in indexed]),
        duplicate_mask,
    )
    suffixes = [
        bytes(seq[i:].tolist())
        for seq, is_duplicated in zip(indexed, duplicate_mask)
        for i in range(len(seq))
        for _ in range(1 + is_duplicated)
    ]

    def longest_match_length(query):
        return max(
            size
            for size in range(len(query) + 1)
            if sum(s.startswith(query[:size]) for s in suffixes) >= min_count
        )

    actual = index.matching_statistics(
        np.concatenate(sequences),
        sizes_to_offsets([len(seq) for seq in sequences]),
        min_count,
    )
    assert actual.tolist() == [
        longest_match_length(bytes(seq[i:].tolist()))
        for seq in sequences
        for i in range(len(seq))
    ]


def test_deduplicates_sample_and_edge_case_documents_with_one_text_scan(
    spark, docs, corpus
):
    with settings(spark, LARGE_DATA_CONF):
        result_df = remove_duplicate_substrings(docs, shard_words=3000)
        assert_removes_repeats(result_df, corpus, 35)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


@pytest.mark.parametrize(
    "window, alphabet, spread_one_in", [(1, 5000, 1024), (12, 2, 3), (14, 2, 1024)]
)
def test_deduplicates_random_texts_with_many_repeats(
    spark, window, alphabet, spread_one_in
):
    rng = Random(window)
    rows = [
        (
            doc_id,
            " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(80))),
        )
        for doc_id in range(60)
    ]
    result_df = remove_duplicate_substrings(
        make_documents(spark, rows),
        window,
        shard_words=300,
        spread_one_in=spread_one_in,
    )
    assert_removes_repeats(result_df, rows, window)


def test_removes_repeats_of_at_least_window_length_and_preserves_whitespace(spark):
    at_threshold = make_distinct_words("a", 35)
    below_threshold = make_distinct_words("b", 34)
    rows = [
        (1, f"first\nline\t{at_threshold} {below_threshold}\n"),
        (2, f"{below_threshold}\n\nthen {at_threshold}"),
        (3, "z " * 35),
        (4, "y " * 36),
    ]
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_rows(
            remove_duplicate_substrings(make_documents(spark, rows))
        )
    }
    assert actual == {
        1: f"first\nline\t{below_threshold}\n",
        2: f"{below_threshold}\n\nthen ",
        3: "z " * 35,
        4: "",
    }


def test_boilerplate_line_is_distributed_across_shards(spark):
    docs = make_documents(
        spark,
        [
            (
                i,
                f"{make_distinct_words(f'a{i}', 3)} {make_distinct_words('line', 32)} {make_distinct_words(f'b{i}', 3)}",
            )
            for i in range(400)
        ],
    )
    texts_df = docs.select(document_key(docs).alias("document"), "text")
    assert {
        row["anchor"]
        for row in collect_rows(
            substring_dedup._find_candidate_passages(texts_df, 35, spread_one_in=16)
        )
    } == {None}


def test_rows_with_same_routing_key_stay_in_one_shard():
    batches = [
        pa.record_batch({"route": routes, "words": [10] * len(routes)})
        for routes in ([1, 1, 2], [2, 2], [3, 4, 5])
    ]
    assert [
        shard["route"].to_pylist()
        for shard in substring_dedup._split_shards(batches, 20)
    ] == [
        [1, 1],
        [2, 2, 2],
        [3, 4],
        [5],
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()


def test_job_reports_hash_of_remaining_words(spark, corpus_dir):
    rows = sample_rows(corpus_dir, "documents")
    expected = []
    for row, repeated_positions in zip(
        rows, find_repeated_word_positions([row["text"] for row in rows], 35)
    ):
        remaining_words = [
            word
            for i, word in enumerate(words(row["text"]))
            if i not in repeated_positions
        ]
        counts = {
            "n_words": len(remaining_words) + len(repeated_positions),
            "n_removed": len(repeated_positions),
        }
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "kept_sha256": sha256(" ".join(remaining_words)),
            }
        )
    assert_same_rows(
        jobs.repeated_substrings(spark, corpus_dir).drop("removed"), expected
    )
