"""Batch scoring of feature rows with saved models."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from plantcast.models.bundle import ModelBundle, with_model_keys
from plantcast.models.dispatch import apply_models
from plantcast.models.trees import Ensemble
from plantcast.operators.features import FeatureWeeks
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import CATEGORICAL_FEATURES


def score(
    weeks: FeatureWeeks,
    bundle: ModelBundle,
    labels: Sequence[str] = (*SERIES_KEY, "week_number"),
) -> DataFrame:
    """Return each week's model keys, `labels`, quantity and unclipped `prediction`, dropping series with no model."""
    numeric_features = bundle.features.numeric
    categorical_features = ["org", *CATEGORICAL_FEATURES]
    passthrough_cols = list(dict.fromkeys([*bundle.keys, *labels, QUANTITY]))

    def predict_batch(model: Ensemble, batch: pa.Table) -> pa.Array:
        inputs = {name: batch[name].to_numpy() for name in numeric_features}
        return pa.array(
            model.predict(
                inputs
                | {name: batch[name].combine_chunks() for name in categorical_features}
            )
        )

    # Each batch scans all of its model's listed categories, so partition the series to keep few models per task.
    features_df = weeks.for_series(with_model_keys(weeks.series, bundle.keys)).rows(
        [*bundle.keys, "item_code"]
    )
    features_df = features_df.withColumn("is_live", F.col("is_live").cast("string"))
    features_df = features_df.select(
        list(
            dict.fromkeys([*passthrough_cols, *numeric_features, *categorical_features])
        )
    )
    return apply_models(
        features_df,
        bundle,
        predict_batch,
        passthrough_cols,
        StructField("prediction", DoubleType()),
    )
