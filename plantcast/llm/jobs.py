"""Predefined corpus jobs over a directory of Parquet tables: `documents`, `benchmark`, `labels` and `pages`.

Jobs that produce texts, tokens or spans report their SHA-256 digests, so that runs are cheap to compare.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm import bpe, pii, quality_classifier, quality_rules, warc
from plantcast.llm.corpus import split_words
from plantcast.llm.decontamination import contamination_report
from plantcast.llm.simhash import near_duplicate_groups
from plantcast.llm.substring_dedup import remove_duplicate_substrings
from plantcast.llm.token_counts import count_tokens
from plantcast.sources.tables import read_table
from plantcast.storage.scratch import intermediate_folder, materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
FOLDS = 5


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failed rules, then apply the standard policy."""
    metrics = materialize(
        quality_rules.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    base_failed = ~quality_rules.BASE_POLICY.accepts(F.col("failure_bits"))
    results = quality_rules.apply_policy(metrics).withColumn("base_failed", base_failed)
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading, *(name for name in results.columns if name not in leading)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 35 or more words that are duplicated in the corpus, and report the result per document."""
    df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).withColumn("kept", split_words("text"))
    n_words = (F.size("kept") + F.col("n_removed")).alias("n_words")
    return df.select(
        "doc_id",
        n_words,
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        "removed",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the totals, quantile and truncated total at each length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_standard_vocabulary()
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_standard_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, and count the pattern matches by entity type."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span.kind, span["start"], span["end"]),
            ),
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagged_docs = pii.detect_pii(
        read_table(spark, data_dir, "documents"), pii.standard_tagger(spark)
    )
    return tagged_docs.withColumn(
        "matched", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(F.col("matched")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 20% of an item's words."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, then read them back and return the page inventory."""
    archive_uri = intermediate_folder(spark).uri
    warc.write_records(
        warc.build_page_records(
            read_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        archive_uri,
    )
    return warc.page_inventory(spark, archive_uri)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score all documents. `held_out` flags the holdout fold."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0,
        F.lit(False),
    )
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality_classifier.score_documents(
        docs, quality_classifier.fit_classifier(docs, labels)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
