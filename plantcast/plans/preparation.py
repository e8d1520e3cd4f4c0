"""Jobs for each stage of transforming raw purchase records into weekly series and features."""

from pyspark.sql import DataFrame, SparkSession

from plantcast.operators import attributes, cleaning, eligibility, features
from plantcast.plans import inputs
from plantcast.settings import LEAK_FREE_FEATURES, FeatureSettings
from plantcast.sinks.weekly_table import WeeklyDemandTable, merge_deliveries
from plantcast.storage.scratch import job_folder

SLIDING_WINDOW_WEEKS = 26
QUARTER_WEEKS = 13


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates and records without demand, split the category path, and quarantine invalid records."""
    records_df = inputs.purchase_records(spark, data_dir)
    (job_folder(spark, "clean_records") / "unusable_records").store(
        cleaning.find_invalid_records(records_df)
    )
    return cleaning.clean_records(records_df)


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each series' forecast eligibility by order recency and frequency, with the supporting counts."""
    return eligibility.evaluate_eligibility(
        inputs.purchase_records(spark, data_dir)
    ).drop("records")


def reconciled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of eligible series, resolving conflicting item attributes to their latest values."""
    return attributes.reconcile_records(inputs.purchase_records(spark, data_dir))


def prepared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the weekly aggregation: eligible, reconciled records with normalized codes."""
    return inputs.prepared_demand(spark, data_dir).records()


def item_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items whose category or description conflicts across records, with the resolved values."""
    return attributes.attribute_conflicts(inputs.purchase_records(spark, data_dir))


def item_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dated history of each item's category and description, which reconciliation overwrites."""
    return attributes.attribute_history(inputs.purchase_records(spark, data_dir))


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand for each eligible series by plant-specific week number."""
    return inputs.prepared_demand(spark, data_dir).weekly()


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense item-week panel per plant, zero-filling weeks without demand and four future weeks."""
    return features.weekly_panel(inputs.prepared_demand(spark, data_dir).histories())


def plant_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each plant's week numbers to dates, through the end of the forecast horizon."""
    return inputs.prepared_demand(spark, data_dir, whole_history=False).calendar()


def late_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly demand, then merge the last two monthly batches, updating weeks with late-arriving records."""
    folder = job_folder(spark, "late_record_merge")
    table = WeeklyDemandTable(
        folder / "weekly_demand", inputs.saved_models(spark, data_dir).table
    )
    return merge_deliveries(inputs.purchase_records(spark, data_dir), table).drop(
        "start_week_date"
    )


def prepare_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation pipeline and write the feature table and each plant's week anchor."""
    prepared = inputs.prepared_demand(spark, data_dir)
    folder = job_folder(spark, "prepare_model_data")
    (folder / "anchors").store(prepared.plants)
    return (folder / "features").store(features.feature_table(prepared.histories()))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from prior weeks only, to prevent target leakage."""
    return features.feature_table(
        inputs.prepared_demand(spark, data_dir).histories(), LEAK_FREE_FEATURES
    )


def long_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quarterly to yearly lag and rolling-window features for a one-quarter horizon."""
    settings = FeatureSettings(lags=(13, 26, 52), windows=(13, 52), carry_warmup=False)
    features_df = features.feature_table(
        inputs.prepared_demand(spark, data_dir).histories(), settings, QUARTER_WEEKS
    )
    return features_df.drop("uom", "cn_2", "week_sin", "week_cos", "is_live")


def expanding_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default, expanding-window training set from all of each plant's observed weeks."""
    histories = inputs.prepared_demand(spark, data_dir).histories()
    return features.training_weeks(histories).rows().select(features.feature_columns())


def sliding_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sliding-window training set from each plant's latest 26 weeks of features."""
    histories = inputs.prepared_demand(spark, data_dir).histories()
    training_weeks = features.training_weeks(
        histories, train_window=SLIDING_WINDOW_WEEKS
    )
    return training_weeks.rows().select(features.feature_columns())
