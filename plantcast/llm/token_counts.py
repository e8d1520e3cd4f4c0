"""Exact token statistics computed from a histogram of tokenized document lengths.

The corpus is tokenized once. Totals, quantiles and token counts after truncation to any context limit are then derived
from suffix sums over the histogram, which has at most about sqrt(2 * total tokens) rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.bpe import Vocabulary, encode
from plantcast.storage.scratch import materialize

# Suffix sums are partitioned into buckets of this many lengths. Lengths fit in 31 bits, giving at most 32,768 buckets.
LENGTH_BUCKET_SIZE = 1 << 16


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the `length_histogram` of the untruncated texts. Null text has length 0; duplicate rows each count."""
    return length_histogram(encode(docs.select("text"), vocabulary))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens` (null counts as 0), or no rows for empty input.

    `n_docs` counts documents of exactly that length. `docs_at_least` and `tokens_at_least` count documents of at least
    that length and their tokens. `shorter` is the next smaller length, or -1. With the length as the context limit,
    `truncated_tokens` is how many of `total_tokens` remain, and `share_within` is the fraction of `total_docs` that fit
    without truncation.
    """
    length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    counts = materialize(lengths.groupBy(length).agg(F.count("*").alias("n_docs")))
    counts = counts.withColumns(
        {
            "band": F.floor(F.col("n_tokens") / LENGTH_BUCKET_SIZE),
            "tokens": F.col("n_tokens") * F.col("n_docs"),
        }
    )

    bucket_window = Window.orderBy("band")
    higher_buckets = bucket_window.rowsBetween(1, Window.unboundedFollowing)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = (
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    bucket_stats = (
        counts.groupBy("band")
        .agg(*aggs)
        .select(
            "band",
            F.lag("longest", 1, -1).over(bucket_window).alias("longest_below"),
            *(
                F.coalesce(F.sum(name).over(higher_buckets), F.lit(0)).alias(
                    f"{name}_above"
                )
                for name in ("docs", "tokens")
            ),
            *(
                F.sum(name).over(all_buckets).alias(f"total_{name}")
                for name in ("docs", "tokens")
            ),
        )
    )

    suffix_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    histogram = counts.join(F.broadcast(bucket_stats), "band").select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.lead("n_tokens").over(suffix_window), "longest_below").alias(
            "shorter"
        ),
        (F.sum("n_docs").over(suffix_window) + F.col("docs_above")).alias(
            "docs_at_least"
        ),
        (F.sum("tokens").over(suffix_window) + F.col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    share = (_count_shorter_docs() + F.col("n_docs")) / F.col("total_docs")
    return histogram.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(F.col("n_tokens")),
            "share_within": share,
        }
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with `total_docs` and `total_tokens`, both 0 for an empty corpus."""
    return histogram.agg(
        *(
            F.coalesce(F.max(name), F.lit(0)).alias(name)
            for name in ("total_docs", "total_tokens")
        )
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each `share` in [0, 1], return the smallest `n_tokens` that covers at least that fraction of documents."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError("shares must lie between 0 and 1")
    # Use decimal arithmetic because 0.07 * 100 exceeds 7 in binary floating point.
    share_array = F.array(*(F.lit(Decimal(str(share))) for share in shares)).cast(
        "array<decimal(16, 15)>"
    )
    exploded = histogram.withColumn("share", F.explode(share_array))
    rank = (
        F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
        - _count_shorter_docs()
    )
    return exploded.filter(rank.between(1, F.col("n_docs"))).select(
        F.col("share").cast("double"), "n_tokens"
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (`docs_cut`) and remaining tokens (`truncated_tokens`) for each `context_limit`."""
    if not all(limit >= 0 for limit in limits):
        raise ValueError("limits must not be negative")
    limit = F.col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    is_first_above_limit = (F.col("shorter") <= limit) & (limit < F.col("n_tokens"))
    all_within_limit = (F.col("docs_at_least") == F.col("n_docs")) & (
        limit >= F.col("n_tokens")
    )
    return exploded.filter(is_first_above_limit | all_within_limit).select(
        limit,
        F.when(is_first_above_limit, F.col("docs_at_least"))
        .otherwise(0)
        .alias("docs_cut"),
        _tokens_after_truncation(F.least(limit, "n_tokens")).alias("truncated_tokens"),
    )


def _count_shorter_docs() -> Column:
    return F.col("total_docs") - F.col("docs_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )
