"""Tests for byte-level BPE, using tiktoken as the reference, and for token length statistics."""

import math
import os
from fractions import Fraction
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from plantcast.llm import bpe, jobs, token_counts
from plantcast.llm.arrays import iter_text_blocks
from tests.helpers import assert_same_rows, column_values, collect_rows, table
from tests.llm.samples import (
    make_documents,
    sample_rows,
    sha256,
    standard_encoding,
    tiktoken_encoding,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_standard_vocabulary()


def test_encoding_matches_reference_and_round_trips(docs, corpus, vocabulary):
    rows = collect_rows(
        bpe.decode(
            bpe.encode(docs.withColumn("token_ids", docs.text), vocabulary, 100_000),
            vocabulary,
        )
    )
    assert len(rows) == len(corpus)
    for row in rows:
        assert row["token_ids"] == standard_encoding().encode_ordinary(
            row["text"] or ""
        )
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (row["text"] or "").encode(),
        )


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_reference_on_mixed_whitespace_scripts_and_repeats(name):
    fragments = [
        *"  \n\t\r\xa0 \x1c\x85'.-=0é漢😀",
        "'s",
        "'ll",
        "aa",
        "ab",
        " the",
        "<|endoftext|>",
        "привет",
        "-" * 70,
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    vocab = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert bpe.encode_texts(pa.array(texts), vocab).to_pylist() == list(
        map(standard_encoding(name).encode_ordinary, texts)
    )


def test_pretokenization_matches_reference_for_unicode_planes_with_letters(vocabulary):
    # A contraction is a separate token only when it follows a letter, a digit or whitespace.
    probes = [
        f"{chr(code_point)}'s "
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    for text, token_ids in zip(
        texts, bpe.encode_texts(pa.array(texts), vocabulary).to_pylist(), strict=True
    ):
        assert token_ids == standard_encoding().encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_with_random_ranks_and_custom_pattern(seed):
    rng, pattern = Random(seed), r"[ab ]+|\."
    tokens = rng.sample(
        [
            bytes(letters)
            for size in (2, 3, 4)
            for letters in product(b"ab", repeat=size)
        ],
        14,
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + i for i, token in enumerate([*tokens, b"a "])
    }
    vocab = bpe.Vocabulary.from_ranks(ranks, pattern)
    reference_encoder = tiktoken_encoding(ranks, pattern)
    for text in (
        "".join(rng.choices("ab .", [9, 9, 1, 1], k=rng.randrange(16)))
        for _ in range(40)
    ):
        assert bpe.encode_texts(pa.array([text]), vocab).to_pylist() == [
            reference_encoder.encode_ordinary(text)
        ]


def test_unknown_ids_decode_to_null_and_vocabulary_requires_all_bytes(
    spark, vocabulary
):
    token_ids_df = table(
        spark,
        list(enumerate([None, [], [64, None], [-1], [10**6], [64, 65]])),
        "place int, token_ids array<int>",
    )
    assert column_values(bpe.decode(token_ids_df, vocabulary), "decoded", "place") == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]
    with pytest.raises(ValueError, match="single bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_text_blocks_regroup_batches_without_splitting_texts():
    batches = [
        pa.array(["a" * 500, "b"]),
        pa.array([], pa.string()),
        pa.array(["c", "d" * 300, ""]),
    ]
    assert [block.to_pylist() for block in iter_text_blocks(batches, 300)] == [
        ["a" * 500],
        ["b", "c", "d" * 300],
        [""],
    ]


def test_computes_totals_quantiles_and_truncated_totals_from_histogram(spark):
    lengths = [
        0,
        0,
        70_000,
        70_000,
        65_535,
        65_536,
        400_000,
        *(i * i % 23 for i in range(93)),
    ]
    histogram_df = token_counts.length_histogram(
        table(spark, [(None,), *zip(lengths[1:])], "n_tokens int")
    )
    assert collect_rows(token_counts.corpus_totals(histogram_df)) == [
        {"total_docs": 100, "total_tokens": sum(lengths)}
    ]

    quantiles = [percent / 100 for percent in range(101)]
    ranks = [max(math.ceil(Fraction(str(quantile)) * 100), 1) for quantile in quantiles]
    assert column_values(
        token_counts.length_quantiles(histogram_df, quantiles), "n_tokens", "share"
    ) == [sorted(lengths)[rank - 1] for rank in ranks]

    limits = [*range(25), 65_535, 65_536, 69_999, 200_000, 400_000, 10**12]
    expected = [
        {
            "context_limit": limit,
            "docs_cut": sum(n > limit for n in lengths),
            "truncated_tokens": sum(min(n, limit) for n in lengths),
        }
        for limit in limits
    ]
    assert_same_rows(token_counts.truncated_totals(histogram_df, limits), expected)


def test_counts_tokens_for_edge_case_documents_and_empty_input(
    spark, docs, corpus, vocabulary
):
    total_tokens = sum(
        len(standard_encoding().encode_ordinary(text or "")) for _, text in corpus
    )
    assert tuple(
        token_counts.corpus_totals(token_counts.count_tokens(docs, vocabulary)).first()
    ) == (len(corpus), total_tokens)
    assert tuple(
        token_counts.corpus_totals(
            token_counts.count_tokens(make_documents(spark, []), vocabulary)
        ).first()
    ) == (0, 0)


def test_jobs_report_digests_and_length_histogram(spark, corpus_dir):
    expected = []
    for row in sample_rows(corpus_dir, "documents"):
        token_ids = standard_encoding().encode_ordinary(row["text"])
        digests = {
            "ids_sha256": sha256(" ".join(map(str, token_ids))),
            "decoded_sha256": sha256(row["text"]),
        }
        expected.append(
            {"doc_id": row["doc_id"], "n_tokens": len(token_ids), **digests}
        )
    assert_same_rows(jobs.token_round_trip(spark, corpus_dir), expected)

    lengths = [row["n_tokens"] for row in expected]
    histogram = collect_rows(jobs.token_length_histogram(spark, corpus_dir))
    assert sorted(
        row["n_tokens"] for row in histogram for _ in range(row["n_docs"])
    ) == sorted(lengths)
    for row in histogram:
        assert row["truncated_tokens"] == sum(min(n, row["n_tokens"]) for n in lengths)
        assert row["share_within"] == sum(n <= row["n_tokens"] for n in lengths) / len(
            lengths
        )
