"""Purchasing reports: company-wide requirements by calendar week and unusually large orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.dates import week_number
from plantcast.operators.ordering import GroupOrder
from plantcast.operators.skew import salted_join
from plantcast.operators.weekly import PreparedDemand
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.storage.scratch import materialize

SPIKE_FACTOR = 5

_SERIES_UNIT_KEY = [*SERIES_KEY, "uom"]


def calendar_week_requirements(forecasts_df: DataFrame) -> DataFrame:
    """Compute requirements per item, unit and Monday-to-Sunday week, prorating each forecast evenly by day."""
    days_since_monday = F.weekday("start_week_date")
    monday = F.date_sub("start_week_date", days_since_monday)
    days_by_week = F.create_map(
        monday, 7 - days_since_monday, F.date_add(monday, 7), days_since_monday
    )
    allocations_df = forecasts_df.select(
        "*", F.explode(days_by_week).alias("week_start", "days")
    ).filter(F.col("days") > 0)
    weekly_totals_df = allocations_df.groupBy("item_code", "uom", "week_start").agg(
        F.count_distinct("org").alias("plants"),
        F.sum("days").alias("plant_days"),
        F.sum(F.col(QUANTITY) * F.col("days") / 7).alias("required_qty"),
    )
    cumulative_window = Window.partitionBy("item_code", "uom").orderBy("week_start")
    return weekly_totals_df.withColumn(
        "cumulative_qty", F.sum("required_qty").over(cumulative_window)
    )


def demand_spikes(prepared: PreparedDemand, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return records above `factor` times the exact median for their series and unit, with the series' weekly total."""
    records_df = prepared.records().join(prepared.plants, "org")
    week = week_number("collection_date").alias("week_number")
    records_df = materialize(
        records_df.select(*_SERIES_UNIT_KEY, "collection_date", QUANTITY, week)
    )
    spikes_df = salted_join(
        records_df, _compute_exact_medians(records_df), _SERIES_UNIT_KEY
    ).filter(F.col(QUANTITY) > factor * F.col("median_qty"))
    weekly_totals_df = records_df.groupBy(*SERIES_KEY, "week_number").agg(
        F.sum(QUANTITY).alias("week_qty")
    )
    return spikes_df.join(weekly_totals_df, [*SERIES_KEY, "week_number"]).select(
        *_SERIES_UNIT_KEY,
        "collection_date",
        QUANTITY,
        "peer_records",
        "median_qty",
        "week_number",
        "week_qty"
    )


def _compute_exact_medians(records_df: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts of distinct quantities, so no group has to fit in a single task."""
    quantity_order = GroupOrder(_SERIES_UNIT_KEY, QUANTITY)
    counts_df = quantity_order.split(
        records_df.groupBy(*_SERIES_UNIT_KEY, QUANTITY).count()
    )
    group_sizes_df = counts_df.groupBy(_SERIES_UNIT_KEY).agg(
        F.sum("count").alias("peer_records")
    )
    cumulative_df = quantity_order.running_total(
        counts_df, "reached", F.col("count")
    ).join(group_sizes_df, _SERIES_UNIT_KEY)
    midpoint_offset = 2 * F.col("reached") - F.col("peer_records")
    lower_median, upper_median = (
        F.min(F.when(condition, F.col(QUANTITY)))
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    medians_df = cumulative_df.groupBy(*_SERIES_UNIT_KEY, "peer_records").agg(
        ((lower_median + upper_median) / 2).alias("median_qty")
    )
    return materialize(medians_df.withColumn("records", F.col("peer_records")))
