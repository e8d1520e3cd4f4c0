"""Accuracy reports comparing published forecasts with actual demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.dates import timestamp_literal
from plantcast.functions.numbers import error_metrics
from plantcast.functions.text import normalized_code_columns
from plantcast.operators.cleaning import clean_records
from plantcast.operators.eligibility import get_as_of_timestamp
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.sources.published import FORECAST_KEY, forecasts_by_run
from plantcast.storage.scratch import materialize_lookup_table, materialize


def explode_forecast_days(forecasts_df: DataFrame) -> DataFrame:
    """Explode each plant's forecast weeks into one row per day. Weeks from different runs may overlap."""
    week_start = F.col("start_week_date")
    weeks_df = forecasts_df.select("org", week_start).distinct()
    return materialize_lookup_table(
        weeks_df.withColumn(
            "day",
            F.explode(
                F.array(*(F.date_add(week_start, offset) for offset in range(7)))
            ),
        )
    )


def join_forecast_weeks(
    records_df: DataFrame, forecast_days_df: DataFrame
) -> DataFrame:
    """Join each record to every forecast week that contains it. An equi-join on day avoids a range join."""
    keyed_df = records_df.withColumns(
        {**normalized_code_columns("item_code"), "day": F.to_date("collection_date")}
    )
    return keyed_df.join(forecast_days_df, ["org", "day"]).select(
        *FORECAST_KEY, "collection_date", QUANTITY
    )


def forecast_versus_actual(published_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each published forecast for a completed week with its lead time and actual demand."""
    forecasts_df = materialize(forecasts_by_run(published_df))
    first_weeks_df = materialize_lookup_table(
        forecasts_df.groupBy("run_date", "org").agg(
            F.min("start_week_date").alias("first_week")
        )
    )

    # Most of the history predates the first forecast. A literal bound is pushed down to the scan, before any shuffle.
    (earliest_week,) = first_weeks_df.agg(F.min("first_week").cast("string")).first()
    demand_df = clean_records(records_df).filter(
        F.col("collection_date") >= timestamp_literal(earliest_week)
    )
    demand_df = join_forecast_weeks(demand_df, explode_forecast_days(forecasts_df))
    actuals_df = demand_df.groupBy(FORECAST_KEY).agg(F.sum(QUANTITY).alias("actual"))
    return (
        forecasts_df.filter(
            F.date_add("start_week_date", 7)
            <= F.to_date(get_as_of_timestamp(records_df))
        )
        .join(first_weeks_df, ["run_date", "org"])
        .join(actuals_df, FORECAST_KEY, "left")
        .select(
            "run_date",
            *FORECAST_KEY,
            F.expr("int(datediff(start_week_date, first_week) div 7 + 1)").alias(
                "lead_weeks"
            ),
            "forecast_qty",
            F.coalesce("actual", F.lit(0.0)).alias("actual_qty"),
        )
    )


def accuracy_by_run(comparison_df: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, bias and WAPE per run, plant and lead time from `forecast_versus_actual` output."""
    total_absolute_error = F.sum(F.abs(F.col("forecast_qty") - F.col("actual_qty")))
    return comparison_df.groupBy("run_date", "org", "lead_weeks").agg(
        F.count("*").alias("cases"),
        *error_metrics("forecast_qty", "actual_qty"),
        F.try_divide(total_absolute_error, F.sum("actual_qty")).alias("wape"),
    )


def worst_series(comparison_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` series per plant by total absolute error. Each task applies the limit before the shuffle."""
    totals_df = comparison_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("cases"),
        F.sum("forecast_qty").alias("forecast_total"),
        F.sum("actual_qty").alias("actual_total"),
        F.sum(F.abs(F.col("forecast_qty") - F.col("actual_qty"))).alias(
            "absolute_error"
        ),
    )
    rank_window = Window.partitionBy("org").orderBy(
        F.round("absolute_error", 6).desc(), "item_code"
    )
    ranked_df = totals_df.select(
        "org", F.row_number().over(rank_window).alias("place"), *totals_df.columns[1:]
    )
    return ranked_df.filter(F.col("place") <= top_n)
