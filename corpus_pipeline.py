"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm import bpe, pii
from plantcast.llm.corpus import null_to_empty
from plantcast.llm.decontamination import drop_contaminated
from plantcast.llm.jobs import load_standard_vocabulary
from plantcast.llm.quality_rules import filter_by_policy
from plantcast.llm.simhash import drop_near_duplicates
from plantcast.sources.tables import read_table
from plantcast.storage.scratch import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy. Null and empty texts are rejected as too short."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Preserves all rows and null texts."""
    redacted_df = pii.redact(docs, pii.standard_tagger(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its text round-trips through decoding. Null text yields no tokens."""
    decoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_standard_vocabulary()
    )
    round_trips = F.col("decoded") == null_to_empty("text").cast("binary")
    return decoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
