"""Tests for source consolidation on inputs large enough to need many tasks."""

from plantcast.operators.sizing import TASK_ROWS_SETTING
from plantcast.sources.consolidation import consolidate
from tests.helpers import assert_same_rows, make_orders, records_table, settings
from tests.test_task_sizes import get_shuffle_partition_counts


def test_partition_count_accounts_for_all_sources(spark, capsys):
    records = make_orders(90)
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        result = consolidate(
            table=records_table(spark, records[:60]),
            feed=records_table(spark, records[40:]),
        )
    assert get_shuffle_partition_counts(result, capsys) == [11]
    assert_same_rows(
        result,
        [
            row | {"in_table": i < 60, "in_feed": i >= 40}
            for i, row in enumerate(records)
        ],
    )
