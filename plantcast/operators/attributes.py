"""Reconcile item categories and descriptions, which often conflict across plants and over time."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.dates import descending_time_key
from plantcast.functions.numbers import is_positive
from plantcast.functions.text import normalize_code, fill_missing_code, path_levels
from plantcast.operators.cleaning import demand_records, series_records
from plantcast.operators.eligibility import (
    apply_eligibility_rule,
    get_as_of_timestamp,
    lookback_counts,
    sum_lookback_counts,
)
from plantcast.operators.ordering import GroupOrder
from plantcast.operators.sizing import (
    repartition_for_grouping,
    estimate_partition_count,
)
from plantcast.operators.skew import auto_partitioned_join, salted_join
from plantcast.schema import QUANTITY, SERIES_KEY, conform_records
from plantcast.settings import EligibilityRule
from plantcast.storage.scratch import materialize

ATTRIBUTES = ["cn_2", "cn_4", "description"]


def attribute_struct() -> Column:
    """Return the attributes as a struct that sorts by `cn_4`, `cn_2` and `description`, null descriptions last."""
    return F.struct(
        "cn_4", "cn_2", F.isnull("description").alias("undescribed"), "description"
    )


def item_master(clean_df: DataFrame) -> DataFrame:
    """Return each item's latest attributes and whether its records conflict. Supports streaming input."""
    items = clean_df.groupBy("item_code").agg(
        F.max("collection_date").alias("latest_date"), *_attribute_min_max_aggs()
    )
    return items.select(
        "item_code",
        "latest_date",
        *_latest_values(),
        _has_attribute_conflict().alias("conflicted"),
    )


def reconcile_records(
    records: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Return the full history of eligible series, resolving attribute conflicts to each item's latest values.

    All three attributes are overwritten together, in every plant, even if the latest description is null.
    """
    output_columns = [
        "org",
        "item_code",
        "collection_date",
        QUANTITY,
        *ATTRIBUTES,
        "uom",
        "run_period",
        "run_no",
    ]
    clean_df = materialize(series_records(records).select(output_columns))
    variants = _summarize_attribute_variants(
        clean_df, get_as_of_timestamp(records), rule
    )
    series_stats = variants.groupBy(*SERIES_KEY).agg(
        *sum_lookback_counts(), *_attribute_min_max_aggs()
    )

    # Window partitions stay small: an item has one row per plant here, regardless of its record count.
    item_window = Window.partitionBy("item_code")
    cross_plant_aggs = {
        "latest": F.min("latest").over(item_window),
        **{
            f"min_{name}": F.min(f"min_{name}").over(item_window) for name in ATTRIBUTES
        },
        **{
            f"max_{name}": F.max(f"max_{name}").over(item_window) for name in ATTRIBUTES
        },
    }
    corrections = (
        apply_eligibility_rule(series_stats, rule)
        .filter("is_eligible")
        .withColumns(cross_plant_aggs)
        .select(
            *SERIES_KEY,
            "records",
            F.when(_has_attribute_conflict(), F.col("latest.state")).alias(
                "correction"
            ),
        )
    )
    resolved = F.coalesce("correction", attribute_struct())
    return (
        auto_partitioned_join(clean_df, materialize(corrections), SERIES_KEY)
        .withColumns(
            {
                "changed": ~resolved.eqNullSafe(attribute_struct()),
                **{name: resolved[name] for name in ATTRIBUTES},
            }
        )
        .select(*output_columns, "changed")
    )


def attribute_conflicts(
    records: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Return the items that reconciliation changes, with each attribute's distinct count and resolved value."""
    variants = materialize(
        _summarize_attribute_variants(
            series_records(records), get_as_of_timestamp(records), rule
        )
    )
    series_stats = variants.groupBy(*SERIES_KEY).agg(*sum_lookback_counts())
    eligible = materialize(
        apply_eligibility_rule(series_stats, rule)
        .filter("is_eligible")
        .select(*SERIES_KEY, "records")
    )
    count_columns = [f"{name}_values" for name in ATTRIBUTES]
    return (
        salted_join(variants, eligible, SERIES_KEY)
        .groupBy("item_code")
        .agg(
            *(F.count_distinct(name).alias(f"{name}_values") for name in ATTRIBUTES),
            F.count_distinct("org").alias("plants"),
            F.sum("records").alias("records"),
            F.max("collection_date").alias("latest_date"),
            _latest_state(),
        )
        .filter(F.greatest(*count_columns) > 1)
        .select(
            "item_code",
            *count_columns,
            "plants",
            "records",
            "latest_date",
            *_latest_values(),
        )
    )


def attribute_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of item attributes, with one version per change, valid until the next."""
    ordering = GroupOrder(
        ["item_code"], "valid_from", estimate_partition_count(records)
    )
    version_key = ["item_code", "valid_from"]
    demand_df = demand_records(conform_records(records)).select(
        "item_code", F.col("collection_date").alias("valid_from"), *ATTRIBUTES
    )
    states = (
        repartition_for_grouping(demand_df, version_key, ordering.tasks)
        .groupBy(version_key)
        .agg(F.min(attribute_struct()).alias("state"))
    )
    with_previous = ordering.previous(ordering.split(states), "before", F.col("state"))
    changes = materialize(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    )
    ordering = replace(ordering, tasks=estimate_partition_count(changes))
    versions = ordering.following(
        ordering.number(changes, "version"), "valid_to", F.col("valid_from")
    )
    return versions.select(
        "item_code",
        "version",
        *(f"state.{name}" for name in ATTRIBUTES),
        "valid_from",
        "valid_to",
    )


def first_attributes(records: DataFrame, order_columns: list[str]) -> DataFrame:
    """Return the category and unit of each series' first demand record, ordered by `order_columns`, not by date."""
    category = path_levels("category_name")["cn_2"]
    codes = {
        "item_code": fill_missing_code("item_code"),
        "uom": fill_missing_code("uom"),
        "cn_2": category,
    }
    return (
        records.filter(F.col("org").isNotNull() & is_positive(QUANTITY))
        .withColumns({name: normalize_code(code) for name, code in codes.items()})
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(F.struct(*order_columns, "cn_2", "uom")).alias("first"),
            F.count("*").alias("records"),
        )
        .select(
            *SERIES_KEY,
            *(f"first.{name}" for name in ["cn_2", "uom", *order_columns]),
            "records",
        )
    )


def _summarize_attribute_variants(
    clean_df: DataFrame, as_of: Column, rule: EligibilityRule
) -> DataFrame:
    """Aggregate record counts and the latest date by series and attribute combination."""
    latest_date = F.max("collection_date").alias("collection_date")
    return clean_df.groupBy(*SERIES_KEY, *ATTRIBUTES).agg(
        *lookback_counts(as_of, rule), latest_date
    )


def _latest_state() -> Column:
    dated_state = F.struct(
        descending_time_key("collection_date").alias("age"),
        attribute_struct().alias("state"),
    )
    return F.min(dated_state).alias("latest")


def _latest_values() -> list[str]:
    return [f"latest.state.{name}" for name in ATTRIBUTES]


def _attribute_min_max_aggs() -> list[Column]:
    """Return latest, min and max aggregates. Comparing min to max detects conflicts without collecting values."""
    return [
        _latest_state(),
        *(F.min(name).alias(f"min_{name}") for name in ATTRIBUTES),
        *(F.max(name).alias(f"max_{name}") for name in ATTRIBUTES),
    ]


def _has_attribute_conflict() -> Column:
    return reduce(
        or_,
        (~F.col(f"min_{name}").eqNullSafe(F.col(f"max_{name}")) for name in ATTRIBUTES),
    )
