"""Jobs that report on purchase records, series selection and published forecasts."""

from pyspark.sql import DataFrame, SparkSession

from plantcast.operators.cleaning import clean_records
from plantcast.plans import inputs
from plantcast.reports import (
    accuracy,
    demand,
    purchasing,
    quality,
    runs,
    selection,
    sketches,
)
from plantcast.sources.tables import read_table
from plantcast.storage.scratch import spread


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, non-positive, miscategorized and late records per plant and delivery month."""
    return quality.quality_profile(inputs.purchase_records(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records and the demand that is overcounted because a later run redelivered them."""
    return quality.repeated_records(inputs.purchase_records(spark, data_dir))


def mixed_unit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose weekly totals mix different units of measure."""
    return quality.mixed_unit_series(inputs.prepared_demand(spark, data_dir))


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and series remaining after each selection step, per plant."""
    return selection.eligibility_funnel(inputs.purchase_records(spark, data_dir))


def eligibility_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eligible series and record counts across lookback windows and order thresholds."""
    return selection.eligibility_sweep(inputs.purchase_records(spark, data_dir))


def eligibility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eligibility as of each of the last twelve months and count the series that gain or lose it."""
    return selection.eligibility_history(inputs.purchase_records(spark, data_dir))


def item_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series split across spelling variants of an item code and count the records dropped as a result."""
    return selection.item_code_spellings(inputs.purchase_records(spark, data_dir))


def category_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly demand to every level of the category hierarchy, per unit of measure."""
    return demand.category_rollup(
        clean_records(inputs.purchase_records(spark, data_dir))
    )


def series_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' intermittency and variability, to show where weekly forecasts are reliable."""
    return demand.series_profile(inputs.prepared_demand(spark, data_dir))


def forecast_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published forecast for a completed week to that week's actual demand."""
    published_df = inputs.published_forecasts(spark, data_dir)
    return accuracy.forecast_versus_actual(
        published_df, inputs.purchase_records(spark, data_dir)
    )


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for published forecasts per run, plant and lead time."""
    return accuracy.accuracy_by_run(forecast_versus_actual(spark, data_dir))


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten series per plant with the largest published forecast error, for planners to review."""
    return accuracy.worst_series(forecast_versus_actual(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the forecast for the same series and week changed from one run to the next."""
    return runs.forecast_revisions(inputs.published_forecasts(spark, data_dir))


def forecast_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each published run has four consecutive weeks per series and no invalid or duplicate rows."""
    return runs.audit_runs(inputs.published_forecasts(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eligible series missing from the latest run, and forecasted series that are no longer eligible."""
    prepared = inputs.prepared_demand(spark, data_dir, whole_history=False)
    return runs.forecast_coverage(inputs.published_forecasts(spark, data_dir), prepared)


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items ordered per plant and month, with totals across both dimensions."""
    return sketches.active_items(inputs.purchase_records(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order quantity quantiles per category and unit, for use as outlier thresholds."""
    return sketches.quantity_quantiles(
        clean_records(inputs.purchase_records(spark, data_dir))
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's most frequent item codes, such as catch-all codes that distort its model."""
    return sketches.frequent_items(inputs.purchase_records(spark, data_dir))


def approx_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record arrival delay per plant, to determine when a week is complete enough to forecast from."""
    return sketches.feed_lateness(spread(read_table(spark, data_dir, "purchase_feed")))


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ratio of actual demand to published forecasts per plant and lead time, to size safety margins."""
    return sketches.error_bands(forecast_versus_actual(spark, data_dir))


def demand_spikes(
    spark: SparkSession, data_dir: str, factor: float = purchasing.SPIKE_FACTOR
) -> DataFrame:
    """List orders far above their series' median quantity, with the training week they inflate."""
    return purchasing.demand_spikes(inputs.prepared_demand(spark, data_dir), factor)
