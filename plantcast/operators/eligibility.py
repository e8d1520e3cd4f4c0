"""Determine forecast eligibility from order recency and frequency. Item codes are compared without normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import months_before, timestamp_literal
from plantcast.operators.cleaning import series_records
from plantcast.schema import SERIES_KEY, conform_records
from plantcast.settings import EligibilityRule


def get_as_of_iso(records: DataFrame) -> str | None:
    """Return the latest `collection_date` as an ISO string, or None if no record has a date."""
    return records.agg(F.max("collection_date").cast("string")).first()[0]


def get_as_of_timestamp(records: DataFrame) -> Column:
    """Return the as-of timestamp for lookbacks: the latest date of any raw record, including non-demand records.

    The value is collected eagerly and returned as a literal, so the lookback start is not recomputed per row.
    """
    return timestamp_literal(get_as_of_iso(conform_records(records)))


def in_lookback(as_of: Column, months: int) -> Column:
    """Return a predicate for records within `months` calendar months up to `as_of`, inclusive of both bounds."""
    return F.col("collection_date").between(months_before(as_of, months), as_of)


def lookback_counts(as_of: Column, rule: EligibilityRule) -> list[Column]:
    """Return aggregates for the total record count and the count in each of the rule's two lookback windows."""
    return [
        F.count("*").alias("records"),
        F.count_if(in_lookback(as_of, rule.active_months)).alias("recent_records"),
        F.count_if(in_lookback(as_of, rule.frequency_months)).alias("order_frequency"),
    ]


def sum_lookback_counts() -> list[Column]:
    """Return aggregates that roll up `lookback_counts` from a finer grain."""
    return [
        F.sum(name).alias(name)
        for name in ("records", "recent_records", "order_frequency")
    ]


def apply_eligibility_rule(series_stats: DataFrame, rule: EligibilityRule) -> DataFrame:
    """Add `is_active` and `is_eligible` flags based on each series' `recent_records` and `order_frequency`."""
    is_active = F.col("recent_records") >= 1
    is_frequent = F.col("order_frequency") >= rule.min_orders
    return series_stats.withColumns(
        {"is_active": is_active, "is_eligible": is_active & is_frequent}
    )


def evaluate_eligibility(
    records: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Return the eligibility flags and supporting counts for every series in the raw records."""
    as_of = get_as_of_timestamp(records)
    by_series = series_records(records).groupBy(*SERIES_KEY)
    last_ordered = F.max("collection_date").alias("last_ordered")
    return apply_eligibility_rule(
        by_series.agg(
            as_of.alias("as_of"), last_ordered, *lookback_counts(as_of, rule)
        ),
        rule,
    )
