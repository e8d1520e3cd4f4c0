"""Build the table of eligible series from compact per-series summaries that support incremental updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.dates import descending_time_key
from plantcast.functions.text import normalize_code, path_levels
from plantcast.operators.eligibility import (
    apply_eligibility_rule,
    lookback_counts,
    sum_lookback_counts,
)
from plantcast.schema import CATEGORY_LEVELS, SERIES_KEY
from plantcast.settings import EligibilityRule
from plantcast.storage.scratch import materialize


def time_span_aggs() -> list[Column]:
    """Return aggregates for `earliest` (timestamp and unit) and `last_ordered`. The grouping must include `uom`."""
    earliest = F.struct(
        F.min("collection_date").alias("collection_date"),
        normalize_code("uom").alias("uom"),
    )
    return [earliest.alias("earliest"), F.max("collection_date").alias("last_ordered")]


def partial_summaries(
    clean_df: DataFrame, as_of: Column, rule: EligibilityRule
) -> DataFrame:
    """Pre-aggregate records by series, category and unit.

    Including the string columns in the grouping key allows a hash aggregation. Taking the minimum of a struct of
    strings instead would force Spark to sort all records.
    """
    return (
        clean_df.groupBy(*SERIES_KEY, "category_name", "uom")
        .agg(*lookback_counts(as_of, rule), *time_span_aggs())
        .withColumns(path_levels("category_name"))
        .withColumn(
            "latest",
            F.struct(descending_time_key("last_ordered").alias("age"), "cn_4", "cn_2"),
        )
        .drop("category_name", "uom", *CATEGORY_LEVELS)
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per series. The merge is associative and commutative."""
    return summaries.groupBy(*SERIES_KEY).agg(
        *sum_lookback_counts(),
        F.min("earliest").alias("earliest"),
        F.max("last_ordered").alias("last_ordered"),
        F.min("latest").alias("latest"),
    )


def build_eligible_series(summaries: DataFrame, rule: EligibilityRule) -> DataFrame:
    """Materialize the eligible series, assigning each the category of its item's latest record across plants.

    No conflict detection is needed, because an item with consistent records already has that category.
    """
    # Window partitions stay small: an item has one row per plant here, regardless of its record count.
    latest = F.min("latest").over(Window.partitionBy("item_code"))
    eligible = apply_eligibility_rule(summaries, rule).filter("is_eligible")
    category = normalize_code(latest["cn_2"]).alias("cn_2")
    return materialize(
        eligible.select(*SERIES_KEY, "records", "earliest", "last_ordered", category)
    )
