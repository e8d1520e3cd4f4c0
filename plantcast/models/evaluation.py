"""Forecast evaluation against historical actuals. Train/test splits are always time-based, never random."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.numbers import error_metrics, root_mean_square
from plantcast.models.bundle import ModelBundle
from plantcast.models.forecasting import forecast
from plantcast.models.training import TrainingSet, fit_concurrently, train_models
from plantcast.operators.features import training_weeks
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import (
    FEATURE_SETS,
    HORIZON,
    LEAK_FREE_FEATURES,
    BoostingSettings,
    FeatureSettings,
)
from plantcast.storage.folders import Folder
from plantcast.storage.scratch import materialize_lookup_table, materialize
from plantcast.storage.versions import VersionedFolder

# Backtest forecast origins, in weeks before each plant's last observed week.
ORIGINS = (4, 8, 12)
MIN_TRAINING_WEEKS = 8


def truncate_histories(
    histories: DataFrame, weeks_back: Sequence[int], min_weeks: int = 1
) -> DataFrame:
    """Truncate the histories once per offset in `weeks_back`, keeping those with at least `min_weeks` remaining.

    The held-out weeks move from `demand` to `actual`, so they cannot leak into the features.
    """
    offset = F.col("weeks_back")
    return (
        histories.withColumn("weeks_back", F.explode(F.lit(list(weeks_back))))
        .withColumn("last_week", F.col("last_week") - offset)
        .filter(F.col("last_week") >= min_weeks)
        .withColumn("actual", F.slice("demand", -offset, offset))
        .withColumn("demand", F.slice("demand", 1, F.size("demand") - offset))
        .drop("weeks_back")
    )


def forecast_with_actuals(
    truncated_histories: DataFrame, bundle: ModelBundle, horizon: int = HORIZON
) -> DataFrame:
    """Forecast from truncated histories and pair each `forecast_qty` with its held-out `actual_qty`."""
    return (
        forecast(truncated_histories, bundle, horizon)
        .withColumnsRenamed({QUANTITY: "forecast_qty", "last_week": "origin_week"})
        .withColumn("actual_qty", F.try_element_at("actual", "lead_weeks"))
        .filter(F.col("actual_qty").isNotNull())
        .drop("actual")
    )


def backtest(
    histories: DataFrame, bundle: ModelBundle, origins: Sequence[int] = ORIGINS
) -> DataFrame:
    """Backtest existing models and return error metrics per plant, forecast origin and lead time."""
    return (
        forecast_with_actuals(truncate_histories(histories, origins), bundle)
        .groupBy("org", "origin_week", "lead_weeks")
        .agg(F.count("*").alias("series"), *error_metrics("forecast_qty", "actual_qty"))
    )


def holdout_accuracy(
    histories: DataFrame,
    work_dir: Folder,
    boosting: BoostingSettings = BoostingSettings(),
    feature_sets: Mapping[str, FeatureSettings] = FEATURE_SETS,
) -> DataFrame:
    """Hold out each plant's last weeks from training and forecast them. Each row includes its plant's RMSE and MAE."""
    truncated_histories = truncate_histories(histories, [HORIZON], MIN_TRAINING_WEEKS)
    training_sets = [
        TrainingSet.build(
            training_weeks(truncated_histories, feature_sets[name]), work_dir / name
        )
        for name in feature_sets
    ]
    forecast_dfs = [
        forecast_with_actuals(truncated_histories, bundle).select(
            F.lit(name).alias("feature_set"),
            *SERIES_KEY,
            "week_number",
            "actual_qty",
            "forecast_qty",
        )
        for name, bundle in zip(
            feature_sets,
            fit_concurrently(
                [(training_set, boosting) for training_set in training_sets]
            ),
        )
    ]
    holdout_df = materialize(reduce(DataFrame.unionByName, forecast_dfs))
    metrics_df = materialize_lookup_table(
        holdout_df.groupBy("feature_set", "org").agg(
            *error_metrics("forecast_qty", "actual_qty")
        )
    )
    return holdout_df.join(metrics_df, ["feature_set", "org"]).select(
        *holdout_df.columns,
        F.col("rmse").alias("plant_rmse"),
        F.col("mae").alias("plant_mae"),
        F.lit(boosting.trees).alias("trees"),
    )


def tune(
    histories: DataFrame,
    work_dir: Folder,
    candidates: Sequence[BoostingSettings],
    features: FeatureSettings = LEAK_FREE_FEATURES,
) -> DataFrame:
    """Return holdout metrics per plant and candidate, flagging the lowest RMSE. Ties go to the earlier candidate.

    All candidates share one persisted training set. Each plant's best settings are saved to `work_dir/chosen_settings`.
    """
    truncated_histories = truncate_histories(histories, [HORIZON], MIN_TRAINING_WEEKS)
    training_set = TrainingSet.build(
        training_weeks(truncated_histories, features), work_dir
    )
    bundles_by_setting = dict(
        enumerate(
            fit_concurrently([(training_set, candidate) for candidate in candidates]),
            start=1,
        )
    )
    model_dfs = [
        fitted.table.withColumn("setting", F.lit(setting_id))
        for setting_id, fitted in bundles_by_setting.items()
    ]
    bundle = ModelBundle(
        reduce(DataFrame.unionByName, model_dfs), features, ("org", "setting")
    )

    def get_hyperparameter(name: str) -> Column:
        return F.lit([getattr(candidate, name) for candidate in candidates])[
            F.col("setting") - 1
        ].alias(name)

    metrics_df = (
        forecast_with_actuals(
            truncated_histories.withColumn(
                "setting", F.explode(F.lit(list(bundles_by_setting)))
            ),
            bundle,
        )
        .groupBy("org", "setting")
        .agg(
            F.count("*").alias("cases"),
            root_mean_square(F.col("actual_qty")).alias("zero_rmse"),
            *error_metrics("forecast_qty", "actual_qty"),
        )
    )
    is_best = (
        F.row_number().over(Window.partitionBy("org").orderBy("rmse", "setting")) == 1
    )
    trial_cols = [
        "org",
        "setting",
        get_hyperparameter("max_depth"),
        get_hyperparameter("learning_rate"),
        "cases",
        "zero_rmse",
    ]
    trials_df = materialize(
        metrics_df.select(
            *trial_cols,
            get_hyperparameter("trees"),
            "rmse",
            "mae",
            is_best.alias("is_best"),
        )
    )
    VersionedFolder(work_dir / "chosen_settings").replace(
        trials_df.filter("is_best").drop("is_best")
    )
    return trials_df


def settings_grid(
    base: BoostingSettings,
    max_depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> list[BoostingSettings]:
    """Return settings for every combination of depth and learning rate, ordered by depth first."""
    return [
        replace(base, max_depth=depth, learning_rate=rate)
        for depth in max_depths
        for rate in learning_rates
    ]


def rolling_origin_validation(
    histories: DataFrame,
    work_dir: Folder,
    boosting: BoostingSettings = BoostingSettings(),
    features: FeatureSettings = LEAK_FREE_FEATURES,
    origins: Sequence[int] = ORIGINS,
) -> DataFrame:
    """Retrain and forecast at each origin, returning totals and error metrics per plant, origin and lead time."""
    truncated_histories = truncate_histories(histories, origins, MIN_TRAINING_WEEKS)
    bundle = train_models(
        truncated_histories, work_dir, features, boosting, keys=("org", "last_week")
    )
    return (
        forecast_with_actuals(truncated_histories, bundle)
        .groupBy("org", "origin_week", "lead_weeks")
        .agg(
            (F.count("*") * F.col("origin_week")).alias("train_rows"),
            F.count("*").alias("series"),
            F.sum("actual_qty").alias("actual_total"),
            root_mean_square(F.col("actual_qty")).alias("zero_rmse"),
            F.lit(boosting.trees).alias("trees"),
            F.sum("forecast_qty").alias("forecast_total"),
            *error_metrics("forecast_qty", "actual_qty"),
        )
        .drop("bias")
    )
