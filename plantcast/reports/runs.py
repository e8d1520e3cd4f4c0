"""Completeness checks and revision reports for published forecast runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.numbers import sum_where
from plantcast.operators.weekly import PreparedDemand
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import HORIZON
from plantcast.sources.published import (
    FORECAST_KEY,
    forecasts_by_run,
    is_usable,
    typed_columns,
)


def forecast_revisions(published_df: DataFrame) -> DataFrame:
    """Compare each forecast with the most recent prior forecast for the same series and week."""
    run_window = Window.partitionBy(FORECAST_KEY).orderBy("run_date")
    return (
        forecasts_by_run(published_df)
        .select(
            *FORECAST_KEY,
            "run_date",
            "forecast_qty",
            F.lag("run_date").over(run_window).alias("previous_run_date"),
            F.lag("forecast_qty").over(run_window).alias("previous_qty"),
        )
        .filter(F.col("previous_run_date").isNotNull())
        .withColumn("change_qty", F.col("forecast_qty") - F.col("previous_qty"))
    )


def audit_runs(published_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Check per run and plant that rows are valid, unique and cover `horizon` consecutive weeks for every series."""
    typed_cols, week = typed_columns(), F.col("week")
    is_valid = week.isNotNull()
    week_stats_df = (
        published_df.withColumns(
            {
                "week": F.when(is_usable(), typed_cols["start_week_date"]),
                "quantity": typed_cols[QUANTITY],
            }
        )
        .groupBy("run_date", *SERIES_KEY, "week")
        .agg(
            F.count("*").alias("row_count"),
            (F.min("quantity") != F.max("quantity")).alias("conflicting"),
        )
    )
    covers_horizon = (
        (F.count(week) == horizon)
        & (F.datediff(F.max(week), F.min(week)) == 7 * (horizon - 1))
        & (F.min(F.weekday(week)) == F.max(F.weekday(week)))
    )
    series_stats_df = week_stats_df.groupBy("run_date", *SERIES_KEY).agg(
        F.sum("row_count").alias("row_count"),
        sum_where(~is_valid, "row_count").alias("unusable_rows"),
        (sum_where(is_valid, "row_count") - F.count(week)).alias("repeated_rows"),
        F.count_if(is_valid & F.col("conflicting")).alias("conflicting_weeks"),
        (F.count(week) > 0).cast("int").alias("series"),
        ((F.count(week) > 0) & ~covers_horizon).cast("int").alias("incomplete_series"),
    )
    return (
        series_stats_df.groupBy("run_date", "org")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in series_stats_df.drop("run_date", *SERIES_KEY).columns
            )
        )
        .withColumn(
            "is_sound", F.expr("unusable_rows + repeated_rows + incomplete_series = 0")
        )
    )


def forecast_coverage(published_df: DataFrame, prepared: PreparedDemand) -> DataFrame:
    """Label each series as 'covered' by the latest run, 'missing' from it, or 'stale' (forecasted but ineligible)."""
    valid_df = published_df.filter(is_usable())
    (latest_run_date,) = valid_df.agg(F.max("run_date")).first()
    forecast_series_df = (
        valid_df.filter(F.col("run_date") == latest_run_date)
        .groupBy(*SERIES_KEY)
        .agg(F.count_distinct("start_week_date").alias("forecast_weeks"))
    )
    status = (
        F.when(F.isnull("forecast_weeks"), "missing")
        .when(F.isnull("last_ordered"), "stale")
        .otherwise("covered")
    )
    return (
        prepared.series()
        .join(forecast_series_df, SERIES_KEY, "full")
        .select(*SERIES_KEY, status.alias("status"), "forecast_weeks", "last_ordered")
        .fillna(0, ["forecast_weeks"])
    )
