"""Combine and deduplicate records from overlapping sources."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import finite_or_null
from plantcast.operators.sizing import (
    RECORD_PARTITION_COLUMNS,
    repartition_for_grouping,
    estimate_partition_count,
)
from plantcast.schema import QUANTITY, RECORD_COLUMNS, conform_records


def consolidate(**sources: DataFrame) -> DataFrame:
    """Return the distinct records across all sources, with an `in_<source>` flag for each source.

    NaN and infinite quantities are normalized to null because sources represent them differently. Each source is
    counted before it is read, so materialize any that are expensive to compute.
    """
    tagged_dfs = [
        conform_records(records).select(*RECORD_COLUMNS, F.lit(index).alias("source"))
        for index, records in enumerate(sources.values())
    ]
    combined_df = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        repartition_for_grouping(
            combined_df, RECORD_PARTITION_COLUMNS, estimate_partition_count(combined_df)
        )
        .withColumn(QUANTITY, finite_or_null(F.col(QUANTITY)))
        .groupBy(RECORD_COLUMNS)
        .agg(
            *(
                F.bool_or(F.col("source") == index).alias(f"in_{name}")
                for index, name in enumerate(sources)
            )
        )
    )
