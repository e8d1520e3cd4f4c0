"""Tests that compare sketch estimates with exact counts and ranks."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from plantcast.plans import reporting
from plantcast.schema import QUANTITY
from tests.brute_force import group_by
from tests.helpers import connect, query, collect_rows, run_named_query


@pytest.fixture(params=["odd rows", "larger sample"])
def tables(request, data_dir, sample_root):
    return data_dir if request.param == "odd rows" else str(sample_root / "sf0.01")


def assert_quantiles(row: dict, values: list[float], **probabilities: float) -> None:
    for name, probability in probabilities.items():
        assert row[name] in values
        assert sum(value <= row[name] for value in values) >= (
            probability - 0.005
        ) * len(values)
        assert sum(value < row[name] for value in values) <= (
            probability + 0.005
        ) * len(values)


def pair_with_exact_groups(
    estimates_df, exact_rows: list[dict], *key_cols: str
) -> list[tuple[dict, list[dict]]]:
    estimates = group_by(collect_rows(estimates_df), *key_cols)
    groups = group_by(exact_rows, *key_cols)
    assert estimates.keys() == groups.keys()
    return [(row, groups[key]) for key, (row,) in estimates.items()]


def test_active_items(spark, tables):
    valid_predicate = f"isfinite({QUANTITY}) AND {QUANTITY} > 0 AND (org || item_code || collection_date) IS NOT NULL"
    scopes = {
        "plant_month": [],
        "plant": ["month_start"],
        "month": ["org"],
        "all": ["org", "month_start"],
    }
    records = query(
        connect(tables),
        f"SELECT org, item_code, collection_date FROM purchase_records WHERE {valid_predicate}",
    )
    exact_rows = [
        row
        | {"scope": scope, "month_start": row["collection_date"].date().replace(day=1)}
        | dict.fromkeys(null_cols)
        for row in records
        for scope, null_cols in scopes.items()
    ]
    for row, group in pair_with_exact_groups(
        reporting.approx_active_items(spark, tables),
        exact_rows,
        "scope",
        "org",
        "month_start",
    ):
        items = {record["item_code"].strip().upper() for record in group}
        assert row["item_estimate"] == pytest.approx(len(items), rel=0.03)


def test_frequent_items(spark, tables):
    counts = defaultdict(Counter)
    for row in query(
        connect(tables),
        "SELECT org, item_code FROM purchase_records WHERE org || item_code IS NOT NULL",
    ):
        counts[row["org"]][row["item_code"].strip().upper()] += 1
    reported = {
        (row["org"], row["item_code"]): row
        for row in collect_rows(reporting.approx_frequent_items(spark, tables))
    }
    for org, items in counts.items():
        assert all(
            (org, item) in reported
            for item, count in items.items()
            if count >= 0.01 * items.total()
        )
    for (org, item), row in reported.items():
        assert row["plant_records"] == counts[org].total()
        assert (
            abs(row["record_estimate"] - counts[org][item])
            <= 0.005 * row["plant_records"]
            <= counts[org][item]
        )


def test_quantity_quantiles(spark, tables):
    exact_rows = run_named_query(connect(tables), "normalized_records")
    for row, group in pair_with_exact_groups(
        reporting.approx_quantity_quantiles(spark, tables), exact_rows, "cn_2", "uom"
    ):
        values = [record[QUANTITY] for record in group]
        assert (row["records"], row["min_qty"], row["max_qty"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles(row, values, p50=0.5, p90=0.9, p99=0.99)


def test_feed_lateness(spark, tables):
    exact_rows = run_named_query(connect(tables), "valid_messages")
    for row, group in pair_with_exact_groups(
        reporting.approx_feed_lateness(spark, tables), exact_rows, "org"
    ):
        delays = [
            (message["received_at"] - message["collection_date"])
            // timedelta(seconds=1)
            for message in group
        ]
        assert (row["messages"], row["max_delay"]) == (len(delays), max(delays))
        assert row["over_a_week"] == sum(delay > 604_800 for delay in delays)
        assert_quantiles(row, delays, p50_delay=0.5, p95_delay=0.95, p99_delay=0.99)


def test_error_bands(spark, tables):
    exact_rows = [
        row
        for row in run_named_query(connect(tables), "forecast_versus_actual")
        if row["forecast_qty"] >= 1
    ]
    for row, group in pair_with_exact_groups(
        reporting.approx_forecast_error_bands(spark, tables),
        exact_rows,
        "org",
        "lead_weeks",
    ):
        ratios = [case["actual_qty"] / case["forecast_qty"] for case in group]
        assert row["cases"] == len(ratios)
        assert_quantiles(row, ratios, p50_ratio=0.5, p80_ratio=0.8, p95_ratio=0.95)
