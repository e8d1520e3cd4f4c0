"""Tests for forecasts from saved models, against a reference that recomputes each plant's features every week."""

import math
from datetime import timedelta

import pytest

from plantcast.models import dispatch
from plantcast.models.bundle import ModelBundle
from plantcast.models.forecasting import forecast
from plantcast.plans import inputs, streams
from plantcast.schema import FORECAST_COLUMNS
from plantcast.settings import LEAK_FREE_FEATURES
from tests import brute_force
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    column_values,
    query,
    settings,
    run_named_query,
    use_records,
)


@pytest.fixture
def models(duck):
    return query(duck, "SELECT * FROM saved_models")


@pytest.fixture
def panel(duck):
    return run_named_query(duck, "weekly_panel")


@pytest.fixture(scope="module")
def histories(spark, data_dir):
    return inputs.prepared_demand(spark, data_dir).histories()


def add_week_start_dates(forecasts, anchors: list[dict]) -> list[dict]:
    anchor_dates = {row["org"]: row["anchor_ts"].date() for row in anchors}
    rows = [
        row
        | {
            "start_week_date": anchor_dates[row["org"]]
            + timedelta(weeks=row["week_number"] - 1)
        }
        for row in forecasts
    ]
    return brute_force.select_columns(rows, *FORECAST_COLUMNS)


def test_recursive_forecast_with_leak_free_features(
    spark, data_dir, duck, histories, panel, models
):
    bundle = ModelBundle(inputs.saved_models(spark, data_dir).table, LEAK_FREE_FEATURES)
    expected = add_week_start_dates(
        brute_force.forecast(panel, models, settings=LEAK_FREE_FEATURES),
        run_named_query(duck, "plant_spans"),
    )
    assert_same_rows(forecast(histories, bundle).select(FORECAST_COLUMNS), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**9])
def test_small_shard_forecasts_match_with_and_without_broadcast(
    spark, data_dir, duck, histories, panel, models, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(dispatch, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(dispatch, "ROWS_PER_CALL", 3)
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        result = forecast(histories, inputs.saved_models(spark, data_dir)).select(
            FORECAST_COLUMNS
        )
        assert_same_rows(
            result,
            add_week_start_dates(
                brute_force.forecast(panel, models),
                run_named_query(duck, "plant_spans"),
            ),
        )


def test_refreshed_forecast_uses_both_history_and_feed(spark, data_dir, duck, models):
    use_records(
        duck,
        query(duck, "SELECT * FROM purchase_records")
        + run_named_query(duck, "stream_feed_ingest"),
    )
    expected = add_week_start_dates(
        brute_force.forecast(run_named_query(duck, "weekly_panel"), models),
        run_named_query(duck, "plant_spans"),
    )
    assert_same_rows(streams.stream_forecast_refresh(spark, data_dir), expected)


def test_plants_without_a_model_are_reported(
    spark, data_dir, histories, panel, models, folder, caplog
):
    report_df = inputs.saved_models(spark, data_dir).report_missing(histories, folder)
    assert set(column_values(report_df, "org")) == {row["org"] for row in panel} - {
        model["org"] for model in models
    }
    assert "Y7" in caplog.text
