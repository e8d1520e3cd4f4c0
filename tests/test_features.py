"""Tests for features, training ranges and scaling on a two-item panel small enough to verify by hand."""

import pytest

from plantcast.models.scaling import scaler_statistics
from plantcast.operators.features import feature_table, training_weeks
from plantcast.schema import QUANTITY
from plantcast.settings import LEAK_FREE_FEATURES, FeatureSettings
from tests import brute_force
from tests.helpers import (
    HISTORY_SCHEMA,
    assert_same_rows,
    column_values,
    make_history_row,
    collect_rows,
    table,
)

A = [10.0, 0.0, 20.0, 0.0, 30.0, 0.0, 0.0, 40.0]
B = [0.0, 0.0, 5.0, 5.0, 0.0, 10.0, 0.0, 0.0]


@pytest.fixture
def histories(spark):
    return table(
        spark,
        [make_history_row("EAST", "B", B), make_history_row("EAST", "A", A)],
        HISTORY_SCHEMA,
    )


def test_standard_features(histories):
    rows = collect_rows(feature_table(histories).orderBy("week_number"))

    def get_values(item: str, feature: str) -> list:
        return [row[feature] for row in rows if row["item_code"] == item]

    assert get_values("A", "lag_1") == [0, 10, 0, 20, 0, 30, 0, 0, 40, 0, 0, 0]
    assert get_values("A", "rolling_avg_4") == [
        0,
        0,
        0,
        7.5,
        12.5,
        12.5,
        7.5,
        17.5,
        10,
        10,
        10,
        0,
    ]
    assert get_values("A", "rolling_pct_change_2") == [
        0,
        0,
        1,
        0,
        0.5,
        0,
        -1,
        1,
        0,
        -1,
        0,
        0,
    ]
    assert get_values("A", "rolling_avg_8") == [0] * 7 + [
        12.5,
        11.25,
        11.25,
        8.75,
        8.75,
    ]
    assert get_values("B", "rolling_avg_8") == [8.75] * 7 + [2.5, 2.5, 2.5, 1.875, 1.25]
    assert get_values("B", "is_live") == [0, 0] + [1] * 10


@pytest.mark.parametrize(
    ("settings", "horizon"),
    [
        (FeatureSettings(lags=(3,), windows=(1, 5, 10, 11), season_weeks=4), 2),
        (FeatureSettings(carry_warmup=False), 1),
    ],
)
def test_custom_settings_match_brute_force(histories, settings, horizon):
    a, b = A + [0.0] * horizon, B + [0.0] * horizon
    expected = [
        {
            "item_code": item,
            QUANTITY: y[week - 1],
            **brute_force.week_features(y, week, previous_series, settings),
        }
        for item, y, previous_series in (("A", a, None), ("B", b, a))
        for week in range(1, len(y) + 1)
    ]
    assert_same_rows(
        feature_table(histories, settings, horizon).drop("org", "uom", "cn_2"), expected
    )


def test_leak_free_features_exclude_current_week_and_other_series(spark, histories):
    modified_df = table(
        spark,
        [
            make_history_row("EAST", "B", B),
            make_history_row("EAST", "A", [*A[:7], 999.0]),
        ],
        HISTORY_SCHEMA,
    )
    before_df, after_df = (
        feature_table(df, LEAK_FREE_FEATURES)
        .filter("week_number <= 8 OR item_code = 'B'")
        .drop(QUANTITY)
        for df in (histories, modified_df)
    )
    assert_same_rows(after_df, before_df)


@pytest.mark.parametrize(
    ("options", "weeks"),
    [
        ({}, range(1, 9)),
        ({"train_window": 0}, range(1, 9)),
        ({"train_window": 3}, range(6, 9)),
        ({"train_window": 30, "test_weeks": 6}, range(1, 7)),
        ({"test_weeks": 20}, []),
    ],
)
def test_training_range(histories, options, weeks):
    training_df = training_weeks(histories, LEAK_FREE_FEATURES, **options).rows()
    assert column_values(training_df.filter("item_code = 'A'"), "week_number") == list(
        weeks
    )


def test_scaler_uses_population_stddev_and_leaves_constants_unscaled(histories):
    stats_df = scaler_statistics(
        training_weeks(histories, LEAK_FREE_FEATURES).rows(), ["week_number", "lag_8"]
    )
    stats_by_feature = {
        row["feature"]: (row["mean"], row["scale"]) for row in collect_rows(stats_df)
    }
    assert stats_by_feature == {
        "week_number": (4.5, pytest.approx(2.291288)),
        "lag_8": (0.0, 1.0),
    }


def test_leak_free_features_reject_carry_warmup():
    with pytest.raises(ValueError, match="carry_warmup"):
        FeatureSettings(include_current=False)
