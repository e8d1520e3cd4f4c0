"""Tests for training models whose categorical cardinality is too high for MLlib, using synthetic plants."""

import random

import pytest
from pyspark.ml.regression import GBTRegressor
from plantcast.models.bundle import POOLED_KEYS
from plantcast.models.scoring import score
from plantcast.models.training import train_models
from plantcast.operators.features import training_weeks
from plantcast.schema import QUANTITY
from plantcast.settings import LEAK_FREE_FEATURES, BoostingSettings
from tests.helpers import (
    HISTORY_SCHEMA,
    make_history_row,
    collect_rows,
    settings,
    table,
)


def test_large_catalogue_learns_item_level_splits_without_mllib(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("MLlib takes the square of the categories"),
    )
    items = [f"I{i}" for i in range(3000)]
    high_demand_items = set(random.Random(0).sample(items, 700))
    series = [
        make_history_row(org, item, [90.0 if item in high_demand_items else 2.0])
        for org in ("EAST", "WEST")
        for item in items
    ]
    histories = table(spark, series, HISTORY_SCHEMA)
    bundle = train_models(
        histories, folder, LEAK_FREE_FEATURES, BoostingSettings(trees=2), POOLED_KEYS
    )
    (model,) = collect_rows(bundle.table)
    assert [len(tree["nodes"]) for tree in model["trees"]] == [3, 1]
    assert model["trees"][0]["nodes"][0]["categories"] == sorted(high_demand_items)
    scores = collect_rows(score(training_weeks(histories, LEAK_FREE_FEATURES), bundle))
    assert len(scores) == 6000
    assert [row["prediction"] for row in scores] == pytest.approx(
        [row[QUANTITY] for row in scores]
    )
