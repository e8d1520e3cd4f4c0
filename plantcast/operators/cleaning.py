"""Filter and deduplicate raw purchase records into valid demand records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import is_positive
from plantcast.functions.text import fill_missing_code, path_depth, path_levels
from plantcast.operators.sizing import (
    RECORD_PARTITION_COLUMNS,
    repartition_for_grouping,
    series_partition_key,
    estimate_partition_count,
)
from plantcast.schema import (
    CATEGORY_LEVELS,
    QUANTITY,
    quoted_column_names,
    conform_records,
)

_PARTITION_KEY_COLUMN = "_series_place"


def is_demand() -> Column:
    """Return a predicate for records with a date, a positive quantity and at most four category levels."""
    return (
        is_positive(QUANTITY)
        & F.col("collection_date").isNotNull()
        & ~_exceeds_category_depth()
    )


def demand_records(records: DataFrame) -> DataFrame:
    """Filter and clean demand records without deduplicating. Use when duplicates are absent or harmless."""
    return _fill_codes(records.filter(is_demand()))


def clean_records(records: DataFrame) -> DataFrame:
    """Return deduplicated demand records, with the category level columns inserted after `category_name`.

    Deduplication compares all input columns, including extra ones.
    """
    demand_df = conform_records(records).filter(is_demand())
    return _fill_codes(
        repartition_for_grouping(
            demand_df, RECORD_PARTITION_COLUMNS, estimate_partition_count(records)
        ).distinct()
    )


def series_records(records: DataFrame) -> DataFrame:
    """Return the clean records that belong to a series, i.e. those with a non-null plant.

    Each non-skewed series is colocated in one partition, so later groupings by series benefit from partial aggregation.
    """
    records = conform_records(records)
    demand_df = records.filter(is_demand() & F.col("org").isNotNull())
    if num_partitions := estimate_partition_count(records):
        demand_df = repartition_for_grouping(
            demand_df.withColumn(
                _PARTITION_KEY_COLUMN, series_partition_key(records, num_partitions)
            ),
            [_PARTITION_KEY_COLUMN],
            num_partitions,
        )
    return _fill_codes(demand_df.distinct().drop(_PARTITION_KEY_COLUMN))


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that must be corrected at the source, with the reason in `problem`."""
    problem = F.when(F.col("collection_date").isNull(), "no_date").when(
        _exceeds_category_depth(), "long_path"
    )
    return (
        conform_records(records)
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def _exceeds_category_depth() -> Column:
    return path_depth("category_name") > len(CATEGORY_LEVELS)


def _fill_codes(records: DataFrame) -> DataFrame:
    columns = quoted_column_names(records)
    insert_index = records.columns.index("category_name") + 1
    codes = {
        "item_code": fill_missing_code("item_code"),
        "uom": fill_missing_code("uom"),
        **path_levels("category_name"),
    }
    return records.withColumns(codes).select(
        *columns[:insert_index], *CATEGORY_LEVELS, *columns[insert_index:]
    )
