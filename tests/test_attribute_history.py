"""Tests for attribute history on inputs large enough to need many tasks."""

from plantcast.operators.ordering import BLOCK_COLUMN, GroupOrder
from plantcast.operators.sizing import TASK_ROWS_SETTING
from plantcast.plans import preparation
from tests.helpers import assert_same_rows, column_values, settings, run_named_query


def test_blocks_respect_task_size_and_preserve_versions(
    spark, data_dir, duck, monkeypatch
):
    original_split, block_sizes = GroupOrder.split, []

    def spy_split(order, df):
        blocks_df = original_split(order, df)
        block_sizes.extend(
            column_values(blocks_df.groupBy(BLOCK_COLUMN).count(), "count")
        )
        return blocks_df

    monkeypatch.setattr(GroupOrder, "split", spy_split)
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        assert_same_rows(
            preparation.item_attribute_history(spark, data_dir),
            run_named_query(duck, "item_attribute_history"),
        )
    assert max(block_sizes) < 300
