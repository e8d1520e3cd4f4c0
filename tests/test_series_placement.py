"""Tests that partitioning co-locates the records of each series while keeping tasks small."""

import pytest
from pyspark.sql import functions as F

from plantcast.operators.attributes import reconcile_records
from plantcast.operators.cleaning import clean_records, series_records
from plantcast.operators.sizing import TASK_ROWS_SETTING
from plantcast.operators.weekly import prepare_demand
from plantcast.storage.scratch import LOOKUP_BYTES_SETTING
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    column_values,
    make_orders,
    records_table,
    settings,
)
from tests.test_task_sizes import get_shuffle_partition_counts

RECORDS = make_orders(2000, "CATCH-ALL") + [
    row for item in [None, *map(str, range(99))] for row in make_orders(10, item)
]
NO_BROADCAST_CONF = LARGE_DATA_CONF | {LOOKUP_BYTES_SETTING: "0"}


def test_small_series_are_colocated_and_hot_series_is_split_across_partitions(
    spark, capsys
):
    records = records_table(spark, RECORDS * 2)
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        cleaned_df = series_records(records)
    assert get_shuffle_partition_counts(cleaned_df, capsys) == [6]
    assert_same_rows(cleaned_df, clean_records(records))
    partitions_per_item = (
        cleaned_df.select("item_code", F.spark_partition_id())
        .distinct()
        .groupBy("item_code")
        .count()
    )
    assert column_values(
        partitions_per_item.filter("item_code = 'CATCH-ALL'"), "count"
    ) == [6]
    assert column_values(partitions_per_item, "count").count(1) >= 98


@pytest.mark.parametrize("count, tasks", [(3000, 8), (15_000, 9), (21_000, 12)])
def test_prepared_records_join_scales_partitions_with_row_count(
    spark, capsys, count, tasks
):
    """The session's shuffle partition count is the lower bound on the number of join tasks."""
    records = records_table(spark, RECORDS + make_orders(count, "HOT"))
    with settings(spark, NO_BROADCAST_CONF | {TASK_ROWS_SETTING: "2000"}):
        prepared = prepare_demand(records).records()
        assert get_shuffle_partition_counts(prepared, capsys) == [tasks, tasks]
        assert column_values(prepared.groupBy("item_code").count(), "count") == [
            10
        ] * 100 + [2000, count]


def test_reconciliation_joins_corrections_in_fixed_size_partitions(spark, capsys):
    records = records_table(
        spark, RECORDS + make_orders(600, "7", "2024-05-02", description="nut")
    )
    with settings(spark, NO_BROADCAST_CONF | {TASK_ROWS_SETTING: "300"}):
        reconciled = reconcile_records(records)
        assert get_shuffle_partition_counts(reconciled, capsys) == [12, 12]
        assert reconciled.count() == 3600
        assert (
            column_values(
                reconciled.filter("changed AND item_code = '7'"), "description"
            )
            == ["nut"] * 10
        )
