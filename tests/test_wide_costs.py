"""Tests that training on large catalogues avoids reprocessing weekly rows, using synthetic plants."""

import numpy as np
import pytest

from plantcast.models import scaling
from plantcast.models.training import TrainingSet
from plantcast.operators.features import training_weeks
from plantcast.schema import QUANTITY
from plantcast.settings import LEAK_FREE_FEATURES
from tests.helpers import HISTORY_SCHEMA, table
from tests.test_training import make_plant_series

SCALERS = {("EAST", "week"): (2.0, 4.0)}


@pytest.fixture
def rows(spark):
    """Return a DataFrame of six items with 50 weekly rows each."""
    target_expr = f"double(id * id % 17 + 9 * (id div 50 % 3) + if(id % 50 > 30, 100, 0)) AS {QUANTITY}"
    return spark.range(0, 300, 1, 1).selectExpr(
        "'EAST' AS model_id", "id % 50 AS week", "id div 50 AS item", target_expr
    )


def test_training_matrix_stores_rows_only_for_mllib_models(spark, folder):
    histories = table(
        spark,
        make_plant_series("WIDE", 501, 3) + make_plant_series("NARROW", 4, 3),
        HISTORY_SCHEMA,
    )
    training_set = TrainingSet.build(
        training_weeks(histories, LEAK_FREE_FEATURES), folder
    )
    assert spark.read.parquet(training_set.matrix.path).count() == 4 * 3


def test_numpy_and_spark_standardization_match_exactly(spark):
    values = [0.0, 0.3, 0.1 + 0.2, -7.25, 1e12]
    scaler_expr = "array(named_struct('mean', 0.3D, 'scale', 1.7D)) AS scaler"
    scaled_df = scaling.standardize(
        table(spark, list(zip(values)), "x double").selectExpr("x", scaler_expr), ["x"]
    )
    assert scaling.standardize_values(np.array(values), 0.3, 1.7).tolist() == [
        row.z_x for row in scaled_df.collect()
    ]
