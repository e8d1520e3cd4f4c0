"""Feature diagnostics: target correlation, feature importance and drift."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from plantcast.models.bundle import ModelBundle
from plantcast.models.scaling import scaler_statistics
from plantcast.operators.features import FeatureWeeks, training_weeks
from plantcast.schema import QUANTITY
from plantcast.settings import FEATURE_SETS, FeatureSettings

# A feature has drifted when its mean shifts by more than this many saved standard deviations.
DRIFT_THRESHOLD = 0.5


def target_correlation(
    histories: DataFrame, feature_sets: Mapping[str, FeatureSettings] = FEATURE_SETS
) -> DataFrame:
    """Compute each numeric feature's Pearson correlation with the target per plant; null if either is constant."""

    def compute_correlations(name: str, settings: FeatureSettings) -> DataFrame:
        correlations_sql = ", ".join(
            f"""'{feature}', if(least(stddev_pop({feature}), stddev_pop({QUANTITY})) < {ZERO_TOLERANCE}, NULL,
                covar_pop({feature}, {QUANTITY}) / (stddev_pop({feature}) * stddev_pop({QUANTITY})))"""
            for feature in settings.numeric
        )
        return (
            training_weeks(histories, settings)
            .rows()
            .groupBy("org")
            .agg(
                F.count("*").alias("train_rows"),
                F.expr(f"map({correlations_sql})").alias("correlations"),
            )
            .select(
                "*",
                F.lit(name).alias("feature_set"),
                F.explode("correlations").alias("feature", "correlation"),
            )
        )

    correlations_df = reduce(
        DataFrame.unionByName,
        (
            compute_correlations(name, settings)
            for name, settings in feature_sets.items()
        ),
    )
    correlation = snap_to_zero(F.col("correlation")).alias("correlation")
    return correlations_df.select(
        "org", "feature_set", "feature", "train_rows", correlation
    )


def feature_drift(
    training_df: DataFrame, bundle: ModelBundle, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compare each feature's current mean and scale with those saved with the plant's model, and flag drift."""
    baseline_df = bundle.table.select(
        "org", F.inline("scaler").alias("feature", "saved_mean", "saved_scale")
    )
    mean_shift = (F.col("mean") - F.col("saved_mean")) / F.col("saved_scale")
    return (
        scaler_statistics(training_df, bundle.features.numeric)
        .join(baseline_df, ["org", "feature"])
        .drop("train_rows")
        .withColumns(
            {
                "mean_shift": snap_to_zero(mean_shift),
                "scale_ratio": snap_to_zero(F.col("scale") / F.col("saved_scale")),
                "drifted": F.round(F.abs(mean_shift), 6) > threshold,
            }
        )
    )


def feature_importance(weeks: FeatureWeeks, bundle: ModelBundle) -> DataFrame:
    """Compute each feature's share of the squared error reduction per plant, and flag constant features.

    `weeks` must be the bundle's training weeks. The saved scalers hold the standard deviation of every non-constant
    feature, so weekly rows are regenerated only for plants with a scale of 1, which can also mean zero variance.
    """
    ambiguous_plants_df = bundle.table.filter(
        F.array_contains("scaler.scale", 1.0)
    ).select("org")
    recheck_df = weeks.for_series(
        weeks.series.join(ambiguous_plants_df, "org", "left_semi")
    ).rows()
    numeric_flags_sql = ", ".join(
        f"'{name}', stddev_pop({name}) < {ZERO_TOLERANCE}"
        for name in bundle.features.numeric
    )
    is_constant = {
        name: F.min(name) == F.max(name) for name in ("item_code", "cn_2", "uom")
    }
    is_constant["is_live"] = F.min(weeks.is_live(weeks.first)) == F.max(
        weeks.is_live(weeks.last)
    )
    categorical_flags = F.map_from_arrays(
        F.lit(list(is_constant)), F.array(*is_constant.values())
    ).alias("categorical")
    total_gain = F.aggregate(
        F.map_values("gains"), F.lit(0.0), lambda acc, gain: acc + gain
    )
    return (
        bundle.table.select("org", "gains", F.size("trees").alias("trees"))
        .join(
            weeks.series.filter(weeks.first <= weeks.last)
            .groupBy("org")
            .agg(categorical_flags),
            "org",
        )
        .join(
            recheck_df.groupBy("org").agg(
                F.expr(f"map({numeric_flags_sql})").alias("numeric")
            ),
            "org",
            "left",
        )
        .select("*", F.explode("gains").alias("feature", "gain"))
        .select(
            "org",
            "feature",
            F.expr("coalesce(categorical[feature], numeric[feature], false)").alias(
                "is_constant"
            ),
            F.coalesce(F.try_divide("gain", total_gain), F.lit(0.0)).alias(
                "importance"
            ),
            "trees",
        )
    )
