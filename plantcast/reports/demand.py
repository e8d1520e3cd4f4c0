"""Rollups and profiles of historical and forecast demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.dates import month_start
from plantcast.functions.numbers import snap_to_zero
from plantcast.functions.text import (
    normalized_code_columns,
    fill_missing_code,
    path_levels,
)
from plantcast.operators.weekly import PreparedDemand
from plantcast.schema import CATEGORY_LEVELS, QUANTITY, SERIES_KEY


def category_rollup(clean_df: DataFrame) -> DataFrame:
    """Roll up monthly demand to every level of the category hierarchy, per unit of measure."""
    group_cols = ["month_start", "uom"]
    item_totals_df = (
        clean_df.withColumn("month_start", month_start("collection_date"))
        .groupBy(*group_cols, "category_name", "item_code")
        .agg(F.count("*").alias("records"), F.sum(QUANTITY).alias("total_qty"))
        .withColumns(path_levels("category_name"))
        .withColumns(normalized_code_columns(*CATEGORY_LEVELS, "uom", "item_code"))
    )
    grouping_sets = [
        [*group_cols, *CATEGORY_LEVELS[:depth]]
        for depth in range(len(CATEGORY_LEVELS) + 1)
    ]
    return (
        item_totals_df.groupingSets(grouping_sets, *group_cols, *CATEGORY_LEVELS)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("item_code").alias("item_count"),
            F.sum("total_qty").alias("total_qty"),
        )
        .withColumn("depth", F.size(F.array_compact(F.array(*CATEGORY_LEVELS))))
        .select(
            *group_cols, "depth", *CATEGORY_LEVELS, "records", "item_count", "total_qty"
        )
    )


def series_profile(prepared: PreparedDemand) -> DataFrame:
    """Profile each series' intermittency and variability, from its first week with demand to its plant's last week."""
    week = F.col("week_number")
    last_week = F.col("last_week")
    next_demand_week = F.coalesce(
        F.lead(week).over(Window.partitionBy(*SERIES_KEY).orderBy(week)), last_week + 1
    )
    live_weeks = F.max(last_week) - F.min(week) + 1
    return (
        prepared.weekly()
        .join(prepared.plants, "org")
        .withColumn("gap", next_demand_week - week - 1)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(week).alias("first_week"),
            live_weeks.alias("live_weeks"),
            F.count("*").alias("demand_weeks"),
            (live_weeks / F.count("*")).alias("weeks_per_demand"),
            F.avg(QUANTITY).alias("mean_size"),
            snap_to_zero(F.var_pop(QUANTITY) / F.avg(QUANTITY) / F.avg(QUANTITY)).alias(
                "size_cv2"
            ),
            F.max("gap").alias("longest_gap"),
        )
    )


def forecast_rollup(forecasts_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Roll up forecasts by category, unit and lead time to plant, division and company-wide totals."""
    group_cols = ["cn_2", "uom", "lead_weeks"]
    plant_totals_df = (
        forecasts_df.groupBy("org", *group_cols)
        .agg(F.count("*").alias("series"), F.sum(QUANTITY).alias("forecast_qty"))
        .join(plants_df.select("org", "division"), "org", "left")
        .withColumn("division", fill_missing_code("division"))
    )
    scope = (
        F.when(F.isnull("division"), "all")
        .when(F.isnull("org"), "division")
        .otherwise("plant")
    )
    return (
        plant_totals_df.groupingSets(
            [["division", "org", *group_cols], ["division", *group_cols], group_cols],
            "division",
            "org",
            *group_cols
        )
        .agg(
            F.sum("series").alias("series"), F.sum("forecast_qty").alias("forecast_qty")
        )
        .select(scope.alias("scope"), "*")
    )
