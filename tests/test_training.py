"""Tests for training, saving, resuming and evaluating models on small synthetic plants with a learnable pattern."""

import math
import random
from dataclasses import replace
from statistics import fmean, pstdev

import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from plantcast.models import evaluation
from plantcast.models.bundle import POOLED_KEYS, ModelBundle
from plantcast.models.diagnostics import feature_importance
from plantcast.models.forecasting import forecast
from plantcast.models.retraining import retrain_drifted
from plantcast.models.scoring import score
from plantcast.models.training import TrainingSet, train_models, training_report
from plantcast.operators.features import training_weeks
from plantcast.schema import QUANTITY
from plantcast.settings import LEAK_FREE_FEATURES, BoostingSettings
from plantcast.storage.folders import Folder
from tests import brute_force
from tests.helpers import (
    HISTORY_SCHEMA,
    assert_same_rows,
    column_values,
    make_history_row,
    collect_rows,
    table,
)

FEW_TREES = BoostingSettings(trees=2)


def make_plant_series(
    org: str, items: int, weeks: int, factor: float = 1.0
) -> list[tuple]:
    """Generate one demand history per item, with random noise around an item-specific baseline."""
    rng = random.Random(org)
    baselines = {f"I{i}": rng.randint(5, 60) * factor for i in range(items)}
    return [
        make_history_row(
            org,
            item,
            [0.0] + [baseline + rng.randint(-4, 4) for _ in range(weeks - 1)],
            category=f"C{baseline % 3}",
        )
        for item, baseline in baselines.items()
    ]


SERIES = (
    make_plant_series("EAST", 12, 24)
    + make_plant_series("east", 5, 14)
    + [make_history_row("ONE/ROW", "I0", [7.0])]
)


@pytest.fixture(scope="module")
def histories(spark):
    return table(spark, SERIES, HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def weeks(histories):
    return training_weeks(histories)


@pytest.fixture(scope="module")
def bundle(spark, weeks, tmp_path_factory):
    return TrainingSet.build(
        weeks, Folder(spark, str(tmp_path_factory.mktemp("training")))
    ).fit(FEW_TREES)


def test_training_report_has_per_plant_stats_and_models_beat_mean_baseline(
    weeks, bundle
):
    report = {row["org"]: row for row in collect_rows(training_report(weeks, bundle))}
    assert {org: (row["series"], row["last_week"]) for org, row in report.items()} == {
        "EAST": (12, 24),
        "east": (5, 14),
        "ONE/ROW": (1, 1),
    }
    for org, row in report.items():
        targets = [
            quantity for series in SERIES if series[0] == org for quantity in series[-1]
        ]
        assert (row["train_rows"], row["trees"]) == (len(targets), 2)
        assert (row["target_mean"], row["target_std"]) == pytest.approx(
            (fmean(targets), pstdev(targets))
        )
        assert row["train_mae"] <= row["train_rmse"] <= row["target_std"] / 2


def test_saved_trees_store_item_codes_and_match_mllib_on_large_catalogue(
    spark, folder, tmp_path
):
    base_series = make_plant_series("EAST", 330, 20)
    series = [
        make_history_row(org, item, demand, category=str(demand[1] % 9))
        for org, item, *_, demand in base_series
    ]
    series.append(make_history_row("EAST", "NEVER ORDERED", [0.0] * 20))
    histories = table(spark, series, HISTORY_SCHEMA)
    weeks = training_weeks(histories, LEAK_FREE_FEATURES)
    training_set = TrainingSet.build(weeks, folder)
    bundle = training_set.fit(BoostingSettings(trees=4)).save(folder / "models")
    (model,) = collect_rows(bundle.table)
    items = sorted(item for _, item, *_ in series)
    assert (
        column_values(
            bundle.categories.filter("feature = 'item_code'"), "category", "code"
        )
        == items
    )
    splits = [
        node
        for tree in model["trees"]
        for node in tree["nodes"]
        if node["feature"] == "item_code"
    ]
    split_items = {item for node in splits for item in node["categories"]}
    assert len(split_items) > 300 and split_items <= set(items)
    assert model["boosting"] == vars(BoostingSettings(trees=4))

    (model_path,) = tmp_path.glob("fits/*/*/version-*")
    mllib_scores_df = GBTRegressionModel.load(str(model_path)).transform(
        training_set.vectors(training_set.profiles.first())
    )
    scores_df = score(weeks, bundle)
    assert_same_rows(
        scores_df.select(QUANTITY, "prediction"),
        mllib_scores_df.select(QUANTITY, "prediction"),
    )
    forecast_df = forecast(
        evaluation.truncate_histories(histories, [1]), bundle, horizon=1
    )
    expected = [
        max(value, 0)
        for value in column_values(
            scores_df.filter("week_number = 20"), "prediction", "item_code"
        )
    ]
    assert column_values(forecast_df, QUANTITY, "item_code") == pytest.approx(expected)


def test_matrix_write_splits_large_plant_across_tasks_and_groups_small_plants(
    spark, folder, tmp_path
):
    series = make_plant_series("LARGE", 80, 10) + [
        row for i in range(10) for row in make_plant_series(f"SMALL{i}", 8, 10)
    ]
    weeks = training_weeks(table(spark, series, HISTORY_SCHEMA), LEAK_FREE_FEATURES)
    TrainingSet.build(replace(weeks, tasks=8), folder)
    file_counts = [
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("matrix/*/model_id=*")
    ]
    assert (
        len(file_counts) == 11 and max(file_counts) >= 4 and sum(file_counts) < 11 + 8
    )


def test_later_trees_scale_residuals_by_learning_rate_and_gains_sum_to_sse_reduction(
    weeks, bundle
):
    model = next(
        model for model in collect_rows(bundle.table) if model["org"] == "EAST"
    )
    samples = []
    stages = [model | {"trees": model["trees"][:1]}, model]
    for row in collect_rows(weeks.rows().filter("org = 'EAST'")):
        first_pred, final_pred = (
            sum(brute_force.contributions(stage, row).values()) for stage in stages
        )
        samples.append(
            {
                "step": round(final_pred - first_pred, 9),
                "residual": row[QUANTITY] - first_pred,
                "left": row[QUANTITY] - final_pred,
            }
        )
    for (step,), leaf_samples in brute_force.group_by(samples, "step").items():
        assert step == pytest.approx(
            0.1 * fmean(sample["residual"] for sample in leaf_samples), abs=1e-8
        )
    sse_reduction = len(samples) * model["target_std"] ** 2 - sum(
        sample["left"] ** 2 for sample in samples
    )
    assert sum(gain for _, gain in model["gains"]) == pytest.approx(sse_reduction)


def test_save_overwrites_bundle_and_reloaded_single_plant_forecast_matches(
    histories, bundle, folder
):
    ModelBundle(bundle.table.limit(1), LEAK_FREE_FEATURES).save(folder)
    assert ModelBundle.load(folder).features == LEAK_FREE_FEATURES
    bundle.save(folder)
    plant_forecast_df = forecast(
        histories.filter("org = 'east'"), ModelBundle.load(folder)
    )
    assert_same_rows(
        plant_forecast_df,
        [
            row
            for row in collect_rows(forecast(histories, bundle))
            if row["org"] == "east"
        ],
    )


def test_resumed_training_fits_only_unfinished_plants(histories, folder, monkeypatch):
    original_fit = GBTRegressor.fit
    fitted_row_counts = []
    failing_row_counts = {5 * 14}

    def fit_or_raise(estimator, df):
        row_count = df.count()
        if row_count in failing_row_counts:
            raise InterruptedError
        fitted_row_counts.append(row_count)
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_or_raise)
    with pytest.raises(InterruptedError):
        train_models(histories, folder, LEAK_FREE_FEATURES, FEW_TREES)
    failing_row_counts.clear()
    assert (
        train_models(histories, folder, LEAK_FREE_FEATURES, FEW_TREES).table.count()
        == 3
    )
    assert sorted(fitted_row_counts) == [1, 5 * 14, 12 * 24]


def test_train_window_limits_training_rows_and_scaler_stats(histories, folder):
    (model,) = collect_rows(
        train_models(
            histories.filter("org = 'EAST'"), folder, boosting=FEW_TREES, train_window=6
        ).table
    )
    assert (
        model["first_train_week"],
        model["last_train_week"],
        model["train_rows"],
    ) == (19, 24, 72)
    assert model["scaler"][0] == {
        "feature": "week_number",
        "mean": 21.5,
        "scale": pytest.approx(pstdev(range(6))),
    }


def test_feature_importances_are_normalized_and_zero_for_constant_features(
    weeks, bundle
):
    importances_by_plant = brute_force.group_by(
        collect_rows(feature_importance(weeks, bundle)), "org"
    )
    totals = {
        org: sum(row["importance"] for row in rows)
        for (org,), rows in importances_by_plant.items()
    }
    assert totals == pytest.approx({"EAST": 1, "east": 1, "ONE/ROW": 0})
    assert [
        (row["feature"], row["importance"])
        for row in importances_by_plant["EAST",]
        if row["is_constant"]
    ] == [("uom", 0.0)]
    assert [row["is_constant"] for row in importances_by_plant["ONE/ROW",]] == [
        True
    ] * 17


def test_pooled_model_forecasts_all_plants(histories, folder):
    train_models(histories, folder, LEAK_FREE_FEATURES, FEW_TREES, POOLED_KEYS).save(
        folder / "models"
    )
    pooled_bundle = ModelBundle.load(folder / "models")
    assert pooled_bundle.table.count() == 1
    assert column_values(
        pooled_bundle.categories.filter("feature = 'org'"), "category", "code"
    ) == ["EAST", "ONE/ROW", "east"]
    forecasts = column_values(forecast(histories, pooled_bundle), QUANTITY)
    assert len(forecasts) == 4 * len(SERIES)
    assert sum(forecasts) == pytest.approx(
        sum(sum(series[-1][-4:]) for series in SERIES), rel=0.2
    )


def test_only_new_and_drifted_plants_are_retrained(spark, bundle, folder):
    current_histories = table(
        spark,
        make_plant_series("EAST", 12, 24)
        + make_plant_series("east", 5, 14, factor=9)
        + make_plant_series("WEST", 2, 9),
        HISTORY_SCHEMA,
    )
    updated_bundle, actions_df = retrain_drifted(
        current_histories, bundle, folder, FEW_TREES
    )
    assert dict(actions_df.collect()) == {
        "EAST": "kept",
        "east": "retrained",
        "WEST": "new",
    }
    trees_before, trees_after = (
        {row["org"]: row["trees"] for row in collect_rows(models.table)}
        for models in (bundle, updated_bundle)
    )
    assert {
        org: trees_before.get(org) == trees for org, trees in trees_after.items()
    } == {
        "EAST": True,
        "ONE/ROW": True,
        "east": False,
        "WEST": False,
    }


def test_holdout_is_excluded_from_training_and_leak_free_features_have_lower_rmse(
    spark, folder
):
    outlier_series = [
        make_history_row("TWIN", item, [*demand[:-4], 1e3, 0.0, 1e3, 0.0])
        for _, item, *_, demand in SERIES[:12]
    ]
    histories = table(
        spark,
        SERIES[:12] + outlier_series + make_plant_series("YOUNG", 2, 11),
        HISTORY_SCHEMA,
    )
    holdout_df = evaluation.holdout_accuracy(histories, folder, FEW_TREES).orderBy(
        "item_code", "week_number"
    )
    groups = brute_force.group_by(collect_rows(holdout_df), "feature_set", "org")
    assert set(groups) == {
        (feature_set, org)
        for feature_set in ("standard", "leak_free")
        for org in ("EAST", "TWIN")
    }
    for rows in groups.values():
        errors = [row["forecast_qty"] - row["actual_qty"] for row in rows]
        assert [row["week_number"] for row in rows] == [21, 22, 23, 24] * 12
        assert rows[0]["plant_rmse"] == pytest.approx(
            math.sqrt(fmean(error * error for error in errors))
        )
        assert rows[0]["plant_mae"] == pytest.approx(fmean(map(abs, errors)))
        assert max(row["forecast_qty"] for row in rows) < 70
    assert groups["leak_free", "EAST"][0]["plant_rmse"] < min(
        6, groups["standard", "EAST"][0]["plant_rmse"]
    )


def test_tuning_saves_candidate_with_lowest_error(histories, folder):
    stump_settings = BoostingSettings(trees=1, max_depth=1)
    deep_settings = BoostingSettings(trees=1, max_depth=4)
    trials_df = evaluation.tune(
        histories.filter("org = 'EAST'"),
        folder,
        [stump_settings, deep_settings, deep_settings],
    )
    assert column_values(trials_df, "is_best", "setting") == [False, True, False]
    (best_trial,) = collect_rows(
        folder.spark.read.parquet(f"{folder.path}/chosen_settings/*")
    )
    holdout_actuals = [
        quantity for series in SERIES[:12] for quantity in series[-1][-4:]
    ]
    assert (best_trial["max_depth"], best_trial["cases"]) == (4, 48)
    assert best_trial["zero_rmse"] == pytest.approx(
        math.sqrt(fmean(quantity**2 for quantity in holdout_actuals))
    )


def test_rolling_origin_validation_requires_eight_weeks_and_aligns_actuals(
    histories, folder
):
    result = collect_rows(
        evaluation.rolling_origin_validation(histories, folder, FEW_TREES)
    )
    origins = set(brute_force.group_by(result, "org", "origin_week"))
    assert origins == {("EAST", 20), ("EAST", 16), ("EAST", 12), ("east", 10)}
    for row in result:
        target_week = row["origin_week"] + row["lead_weeks"]
        actuals = [
            series[-1][target_week - 1] for series in SERIES if series[0] == row["org"]
        ]
        assert (row["train_rows"], row["actual_total"]) == (
            len(actuals) * row["origin_week"],
            sum(actuals),
        )
        assert row["mae"] <= row["rmse"] < row["zero_rmse"] / 2
