"""Selective retraining for new plants and plants with feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.models.bundle import ModelBundle
from plantcast.models.diagnostics import feature_drift
from plantcast.models.training import TrainingSet
from plantcast.operators.features import training_weeks
from plantcast.settings import BoostingSettings
from plantcast.storage.folders import Folder
from plantcast.storage.scratch import broadcast_if_small
from plantcast.storage.versions import VersionedFolder


def retrain_drifted(
    histories: DataFrame,
    bundle: ModelBundle,
    work_dir: Folder,
    boosting: BoostingSettings = BoostingSettings(),
) -> tuple[ModelBundle, DataFrame]:
    """Train models for plants with no model or with a drifted feature, leaving all other models unchanged.

    Returns the updated bundle and each plant's `action`: 'new', 'retrained' or 'kept'.
    """
    weeks = training_weeks(histories, bundle.features)

    def determine_actions() -> DataFrame:
        drift_df = (
            feature_drift(weeks.rows(), bundle)
            .groupBy("org")
            .agg(F.bool_or("drifted").alias("drifted"))
        )
        action = (
            F.when(F.isnull("drifted"), "new")
            .when(F.col("drifted"), "retrained")
            .otherwise("kept")
        )
        return (
            histories.select("org")
            .distinct()
            .join(drift_df, "org", "left")
            .select("org", action.alias("action"))
        )

    actions_df = broadcast_if_small(
        VersionedFolder(work_dir / "actions").resume(determine_actions)
    )
    retraining_weeks = weeks.for_series(
        weeks.series.join(
            actions_df.filter(F.col("action") != "kept"), "org", "left_semi"
        )
    )
    return (
        bundle.updated_with(
            TrainingSet.build(retraining_weeks, work_dir).fit(boosting)
        ),
        actions_df,
    )
