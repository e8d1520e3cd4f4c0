"""Ordinal encoding of categorical features. Each category maps to a distinct integer code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.models.bundle import PER_PLANT_KEYS
from plantcast.models.scaling import plant_scalers, standardize, standardized_names
from plantcast.operators.features import FeatureWeeks, training_weeks
from plantcast.operators.ordering import GroupOrder
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import (
    CATEGORICAL_FEATURES,
    HORIZON,
    STANDARD_FEATURES,
    FeatureSettings,
)
from plantcast.storage.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
)

# The only categorical feature that varies by week. All others are constant within a series.
_TIME_VARYING_FEATURE = "is_live"


def categorical_inputs(keys: Sequence[str]) -> tuple[str, ...]:
    """Return the categorical features for the given model keys, adding `org` for models that span plants."""
    return CATEGORICAL_FEATURES if "org" in keys else (*CATEGORICAL_FEATURES, "org")


def encoded_column_names(categorical_features: Sequence[str]) -> list[str]:
    """Return the encoded column name for each feature."""
    return [f"code_{name}" for name in categorical_features]


def fit_category_codes(
    histories: DataFrame,
    settings: FeatureSettings = STANDARD_FEATURES,
    horizon: int = HORIZON,
    keys: Sequence[str] = PER_PLANT_KEYS,
) -> DataFrame:
    """Assign zero-based category codes per model and feature, in code point order, with feature table row counts.

    A series' categories are constant except for a single `is_live` transition, so the row counts are computed
    without generating the weekly rows.
    """
    total_weeks = F.col("last_week") + horizon
    features = categorical_inputs(keys)
    inactive_weeks = F.least(F.col("first_week") - 1 + settings.delay, total_weeks)
    weeks_by_status = F.create_map(
        F.lit("0"), inactive_weeks, F.lit("1"), total_weeks - inactive_weeks
    )
    spans_df = histories.select(
        "*", F.explode(weeks_by_status).alias(_TIME_VARYING_FEATURE, "weeks")
    ).filter(F.col("weeks") > 0)
    feature_values = F.explode(
        F.map_from_arrays(F.lit(list(features)), F.array(*features))
    ).alias("feature", "category")
    grouped = spans_df.select(*keys, "weeks", feature_values).groupBy(
        *keys, "feature", "category"
    )
    category_order = GroupOrder([*keys, "feature"], "category")
    ranked_df = category_order.number(
        category_order.split(grouped.agg(F.sum("weeks").alias("row_count"))), "place"
    )
    return ranked_df.select(
        *keys, "feature", "category", (F.col("place") - 1).alias("code"), "row_count"
    )


def encode_categoricals(
    weeks: FeatureWeeks, codes_df: DataFrame, keys: Sequence[str] = PER_PLANT_KEYS
) -> DataFrame:
    """Return weekly rows with a `code_` column per categorical input, using stored `fit_category_codes` output.

    Codes are joined before each series is exploded into weekly rows. Each task receives the series of only a few
    models, so a write partitioned by model produces about one file per task instead of one per task and model.
    """
    series_df = weeks.series
    codes_df = broadcast_if_small(codes_df)
    for feature in categorical_inputs(keys):
        lookup_df = codes_df.filter(F.col("feature") == feature)
        lookup_df = lookup_df.select(
            *keys,
            F.col("category").alias(feature),
            F.col("code").alias(f"code_{feature}"),
        )
        if feature == _TIME_VARYING_FEATURE:
            series_df = series_df.join(
                lookup_df.filter(F.col(_TIME_VARYING_FEATURE) == "1").drop(
                    _TIME_VARYING_FEATURE
                ),
                list(keys),
                "left",
            )
        else:
            series_df = series_df.join(lookup_df, [*keys, feature])
    # Category '0' sorts first when present, so its code is always 0.
    live_code = F.when(
        F.col(_TIME_VARYING_FEATURE) == 1, F.col(f"code_{_TIME_VARYING_FEATURE}")
    ).otherwise(0)
    return (
        weeks.for_series(series_df)
        .rows([*keys, "item_code"])
        .withColumn(f"code_{_TIME_VARYING_FEATURE}", live_code)
    )


def scaled_training_matrix(
    histories: DataFrame, settings: FeatureSettings = STANDARD_FEATURES
) -> DataFrame:
    """Build the numeric training matrix: the target, standardized `z_` columns and encoded `code_` columns."""
    weeks = training_weeks(histories, settings)
    encoded_df = encode_categoricals(
        weeks, materialize(fit_category_codes(histories, settings))
    )
    scalers_df = materialize_lookup_table(plant_scalers(weeks.rows(), settings.numeric))
    return standardize(encoded_df.join(scalers_df, "org"), settings.numeric).select(
        *SERIES_KEY,
        "week_number",
        QUANTITY,
        *standardized_names(settings.numeric),
        *encoded_column_names(CATEGORICAL_FEATURES),
    )
