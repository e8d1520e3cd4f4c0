"""Baseline forecasts that need no training: benchmarks for the models, and a fallback for sparse series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.dates import full_weeks_between
from plantcast.operators.cleaning import series_records
from plantcast.operators.eligibility import (
    apply_eligibility_rule,
    get_as_of_timestamp,
    lookback_counts,
    sum_lookback_counts,
)
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import HORIZON, EligibilityRule
from plantcast.storage.scratch import spread

_FIRST_ORIGIN = 8

# SQL expression for each method's forecast of the week at index `target`, given the history up to `origin`.
_METHODS = {
    "zero": "0D",
    "last_week": "demand[origin]",
    "mean_8": f"({' + '.join(f'demand[origin - {lag}]' for lag in reversed(range(8)))}) / 8",
    "last_year": "coalesce(get(demand, target - 52), 0D)",
}


def baseline_errors(histories: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute RMSE and MAE of four baselines per plant and lead time, with a rolling origin over the full history."""
    errors = {
        method: f"({formula} - demand[target])" for method, formula in _METHODS.items()
    }
    metrics_sql = ", ".join(
        f"struct('{method}' AS method, sqrt(avg({error} * {error})) AS rmse, avg(abs({error})) AS mae)"
        for method, error in errors.items()
    )
    return (
        spread(histories)
        .withColumn("lead_weeks", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .filter(F.col("last_week") - F.col("lead_weeks") >= _FIRST_ORIGIN)
        .withColumn(
            "origin",
            F.expr(
                f"explode(sequence({_FIRST_ORIGIN - 1}, size(demand) - 1 - lead_weeks))"
            ),
        )
        .withColumn("target", F.col("origin") + F.col("lead_weeks"))
        .groupBy("org", "lead_weeks")
        .agg(
            F.count("*").alias("cases"),
            F.expr(f"array({metrics_sql})").alias("measures"),
        )
        .select("*", F.inline("measures"))
        .select("org", "method", "lead_weeks", "cases", "rmse", "mae")
    )


def fallback_forecast(
    records: DataFrame,
    rule: EligibilityRule = EligibilityRule(),
    smoothing: float = 0.1,
) -> DataFrame:
    """Forecast weekly demand for active but ineligible series, using Croston's method for intermittent demand.

    The forecast is the smoothed demand size divided by the smoothed interval between weeks with demand.
    """
    as_of = get_as_of_timestamp(records)
    week = -full_weeks_between(F.col("collection_date"), as_of)
    series = (
        series_records(records)
        .groupBy(*SERIES_KEY, week.alias("week"))
        .agg(F.sum(QUANTITY).alias("size"), *lookback_counts(as_of, rule))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "size"))).alias("weeks"),
            F.count("*").alias("demand_weeks"),
            *sum_lookback_counts(),
        )
    )
    intervals = F.expr(
        "transform(slice(weeks, 2, size(weeks)), (later, i) -> double(later.week - weeks[i].week))"
    )
    return (
        apply_eligibility_rule(series, rule)
        .filter(F.col("is_active") & ~F.col("is_eligible"))
        .select(
            *SERIES_KEY,
            "demand_weeks",
            _exponential_smoothing(F.col("weeks.size"), smoothing).alias(
                "smoothed_size"
            ),
            _exponential_smoothing(intervals, smoothing).alias("smoothed_gap"),
        )
        .withColumn("weekly_forecast", F.col("smoothed_size") / F.col("smoothed_gap"))
    )


def _exponential_smoothing(values: Column, smoothing: float) -> Column:
    """Return the final level of simple exponential smoothing, initialized to the first value, or null if empty."""
    return F.aggregate(
        values,
        F.get(values, 0),
        lambda level, value: level + smoothing * (value - level),
    )
