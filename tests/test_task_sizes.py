"""Tests that stages holding full records scale their partition count with input size without changing results."""

import re

import pytest

from plantcast.operators.cleaning import clean_records
from plantcast.operators.sizing import TASK_ROWS_SETTING
from plantcast.plans import preparation
from tests.helpers import (
    assert_same_rows,
    make_orders,
    records_table,
    settings,
    run_named_query,
)


def get_shuffle_partition_counts(df, capsys) -> list[int]:
    df.explain("formatted")
    plan = capsys.readouterr().out
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"Arguments: hashpartitioning\(.*, ([0-9]+)\), [A-Z]", plan
        )
    ]


@pytest.mark.parametrize("count", [150, 600])
def test_cleaning_shuffles_once_into_fixed_size_partitions(spark, capsys, count):
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        cleaned_df = clean_records(records_table(spark, make_orders(count) * 2))
    assert get_shuffle_partition_counts(cleaned_df, capsys) == [count // 50]
    assert cleaned_df.count() == count


@pytest.mark.parametrize(
    "job", [preparation.clean_records, preparation.reconciled_records]
)
def test_small_partitions_do_not_change_results(spark, data_dir, duck, job):
    with settings(spark, {TASK_ROWS_SETTING: "400"}):
        assert_same_rows(job(spark, data_dir), run_named_query(duck, job.__name__))
