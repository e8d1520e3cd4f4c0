"""Tests that large streaming batches are not sorted or deduplicated in a few oversized tasks."""

from pyspark.sql import DataFrameWriter

from plantcast.operators.sizing import TASK_ROWS_SETTING
from plantcast.streaming.backfill import backfill
from plantcast.streaming.job import StreamJob
from plantcast.streaming.ledger import RecordLedger
from tests.helpers import (
    assert_same_rows,
    make_orders,
    make_record,
    records_table,
    collect_rows,
    settings,
)
from tests.test_task_sizes import get_shuffle_partition_counts


def test_ledger_shuffles_batch_once_into_fixed_size_partitions(
    spark, folder, monkeypatch, capsys
):
    ledger = RecordLedger(folder)
    partition_counts = []
    records = [make_record(None, run_no=None), *make_orders(59)]
    original_append = ledger.append
    monkeypatch.setattr(
        ledger,
        "append",
        lambda change, df: (
            partition_counts.append(get_shuffle_partition_counts(df, capsys)),
            original_append(change, df),
        ),
    )
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        assert_same_rows(
            ledger.admit("first", records_table(spark, records[:30] * 2)), records[:30]
        )
        assert_same_rows(
            ledger.admit("second", records_table(spark, records)), records[30:]
        )
    assert partition_counts == [[6], [9]]


def test_backfill_splits_batches_without_partitioned_write(spark, folder, monkeypatch):
    batches = []
    records = [make_record(run_no=None), *make_orders(30)]

    class RecordingJob(StreamJob):
        def apply(self, batch, change):
            batches.append(collect_rows(batch))

        def result(self):
            return [row for batch in batches for row in batch]

    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    assert_same_rows(
        backfill(RecordingJob(folder), records_table(spark, records), "run_no"), records
    )
    assert list(map(len, batches)) == [11, 10, 10]


def test_large_history_is_deduplicated_and_partitioned_by_month_in_one_shuffle(
    spark, folder, monkeypatch, capsys
):
    records = [
        row
        for month in range(1, 7)
        for row in make_orders(20 * month, at=f"2024-0{month}-03")
    ]
    ledger = RecordLedger(folder)
    shuffle_counts = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        df.explain("formatted")
        shuffle_counts.append(
            capsys.readouterr().out.count("Arguments: hashpartitioning")
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    with settings(spark, {TASK_ROWS_SETTING: "120"}):
        assert_same_rows(
            ledger.admit("history", records_table(spark, records * 2)), records
        )
    assert shuffle_counts == [1]
    assert len(ledger.read().inputFiles()) <= 21
    assert_same_rows(ledger.read({2024 * 12 + 1}), records[:20])
