"""Tests for evaluating models whose categorical cardinality is too high for MLlib, using a synthetic plant."""

import pytest
from pyspark.ml.regression import GBTRegressor

from plantcast.models import evaluation
from plantcast.settings import BoostingSettings
from tests.helpers import HISTORY_SCHEMA, column_values, collect_rows, table
from tests.test_training import make_plant_series

SHALLOW_TREE_SETTINGS = BoostingSettings(trees=1, max_depth=3)


@pytest.fixture
def histories(spark, monkeypatch):
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("MLlib takes the square of the categories"),
    )
    return table(spark, make_plant_series("EAST", 600, 20), HISTORY_SCHEMA)


def test_holdout_and_tuning_rmse_match_on_large_catalogue(histories, folder):
    holdout_df = evaluation.holdout_accuracy(
        histories, folder / "holdout", SHALLOW_TREE_SETTINGS
    )
    assert holdout_df.count() == 2 * 4 * 600
    (holdout_rmse,) = set(
        column_values(holdout_df.filter("feature_set = 'leak_free'"), "plant_rmse")
    )
    (best_trial,) = collect_rows(
        evaluation.tune(
            histories,
            folder / "tuning",
            [BoostingSettings(1, 1), SHALLOW_TREE_SETTINGS],
        ).filter("is_best")
    )
    assert (best_trial["setting"], best_trial["rmse"]) == pytest.approx(
        (2, holdout_rmse)
    )
    assert holdout_rmse < best_trial["zero_rmse"] / 4


def test_rolling_origin_validation_trains_one_model_per_origin_on_large_catalogue(
    histories, folder
):
    result = collect_rows(
        evaluation.rolling_origin_validation(histories, folder, SHALLOW_TREE_SETTINGS)
    )
    assert sorted(row["train_rows"] for row in result) == [
        600 * origin for origin in (8, 12, 16) for _ in range(4)
    ]
    assert all(row["rmse"] < row["zero_rmse"] / 4 for row in result)
