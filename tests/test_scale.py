"""Tests for the main query plans and the code paths for large or skewed data, forced here on small inputs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plantcast.operators import skew
from plantcast.operators.cleaning import clean_records
from plantcast.operators.features import feature_table
from plantcast.operators.ordering import BLOCK_COLUMN, GroupOrder
from plantcast.operators.skew import salted_join
from plantcast.plans import inputs, preparation, reporting
from plantcast.settings import LEAK_FREE_FEATURES
from plantcast.storage.scratch import (
    LOOKUP_BYTES_SETTING,
    broadcast_if_small,
    materialize,
)
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings, run_named_query


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 3,000 rows, two thirds of which belong to one series."""
    item = F.expr("if(id % 3 > 0, 'HOT', string(id % 200))").alias("item_code")
    value = F.expr("nullif(id % 7, 0)").alias("value")
    with settings(spark, LARGE_DATA_CONF):
        yield materialize(
            spark.range(3000).select(F.lit("EAST").alias("org"), item, "id", value)
        )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_group_fraction(df, group_col) -> float:
    return df.groupBy(group_col).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_groups_salts_above_broadcast_limit_with_same_result(
    spark, lopsided, monkeypatch, capsys, how
):
    monkeypatch.setattr(skew, "PIECE_RECORDS", 50)
    groups = lopsided.groupBy("item_code").agg(
        F.count("*").alias("records"), F.max("id").alias("last")
    )
    groups = groups.filter("item_code != '3'")
    expected = lopsided.join(groups.drop("records"), "item_code", how)

    broadcast_result = skew.join_groups(
        lopsided, groups, ["item_code"], F.col("id"), how
    )
    assert "hashpartitioning" not in get_query_plan(broadcast_result, capsys)
    assert_same_rows(broadcast_result, expected)
    with settings(
        spark, {LOOKUP_BYTES_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        salted_result = skew.join_groups(
            lopsided, groups, ["item_code"], F.col("id"), how
        )
        assert (
            largest_group_fraction(
                salted_result.select("last", F.spark_partition_id().alias("task")),
                "task",
            )
            < 0.33
        )
        assert_same_rows(salted_result, expected)


def test_group_order_splits_hot_key_and_matches_window_functions(lopsided):
    order = GroupOrder(["item_code"], "id")
    value = F.col("value")
    blocks = order.split(lopsided)
    assert largest_group_fraction(blocks, BLOCK_COLUMN) < 0.25

    result = order.number(order.running_total(blocks, "total", F.col("id")), "place")
    result = order.following(
        order.previous(materialize(result), "before", value), "after", value
    )
    window = Window.partitionBy("item_code").orderBy("id")
    expected = {
        "total": F.sum("id").over(window),
        "place": F.count("*").over(window),
        "before": F.lag(value).over(window),
        "after": F.lead(value).over(window),
    }
    assert_same_rows(result.drop(BLOCK_COLUMN), lopsided.withColumns(expected))


def test_salted_join_distributes_identical_hot_key_rows_without_data_loss(lopsided):
    records = lopsided.select("org", "item_code")
    series = lopsided.groupBy("org", "item_code").agg(
        F.count("*").alias("records"), F.max("id").alias("top")
    )
    joined = salted_join(
        records, materialize(series), ["org", "item_code"], piece_records=20
    )
    assert_same_rows(joined, records.join(series.drop("records"), ["org", "item_code"]))
    assert (
        largest_group_fraction(
            joined.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "job", [preparation.prepare_model_data, preparation.item_attribute_history]
)
def test_results_do_not_depend_on_partitioning(spark, data_dir, duck, job):
    inputs.prepared_demand.cache_clear()
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(job(spark, data_dir), run_named_query(duck, job.__name__))


def test_lookup_is_broadcast_only_below_size_limit(lopsided, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        lopsided.join(broadcast_if_small(lopsided), "id"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        lopsided.join(broadcast_if_small(lopsided, max_bytes=100), "id"), capsys
    )


def test_cleaning_pushes_filters_down_to_scan(spark, data_dir, capsys):
    plan = get_query_plan(
        clean_records(inputs.purchase_records(spark, data_dir)), capsys
    )
    assert "GreaterThan(recommended_total_qty,0.0)" in plan


def test_feature_plan_avoids_windows_python_udfs_and_post_explode_shuffles(
    spark, data_dir, capsys
):
    plan = get_query_plan(
        feature_table(
            inputs.prepared_demand(spark, data_dir).histories(), LEAK_FREE_FEATURES
        ),
        capsys,
    )
    assert not any(
        operator in plan for operator in ("Window", "Sort", "Python", "Arrow")
    )
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_worst_series_applies_partial_limit_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        reporting.worst_forecast_series(spark, data_dir), capsys
    )
