"""Tests for the shuffle cost of finding new records in an export."""

from plantcast.operators.sizing import TASK_ROWS_SETTING
from plantcast.sinks.history import HISTORY_SCHEMA, find_new_records
from tests.helpers import assert_same_rows, make_record, records_table, settings, table
from tests.test_task_sizes import get_shuffle_partition_counts


def test_exports_are_deduplicated_against_history_in_one_shuffle(spark, capsys):
    records = [
        make_record("OLD"),
        make_record("NEW"),
        make_record("NEW"),
        make_record(None, quantity=None),
        make_record("OLD", quantity=2.0),
    ]
    export_rows = [
        row | {"object_name": "a", "record_no": i, "ambiguous_date": False}
        for i, row in enumerate(records)
    ]
    existing_df = records_table(
        spark,
        [
            make_record("OLD"),
            make_record("OLD"),
            make_record(None, quantity=None),
            make_record("OTHER"),
        ],
    )
    with settings(spark, {TASK_ROWS_SETTING: "3"}):
        new_df = find_new_records(
            table(spark, export_rows, HISTORY_SCHEMA), existing_df
        )
    assert get_shuffle_partition_counts(new_df, capsys) == [3]
    assert_same_rows(new_df, [export_rows[1], export_rows[4]])
