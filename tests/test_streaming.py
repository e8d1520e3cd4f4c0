"""Tests for streaming jobs with mid-batch failures, restarts, and late or duplicate rows."""

import os
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from plantcast.models.bundle import ModelBundle
from plantcast.plans import streams
from plantcast.schema import PUBLISHED_COLUMNS, QUANTITY
from plantcast.sinks.weekly_table import WeeklyDemandTable, merge_deliveries
from plantcast.sources.bucket import stream_bucket
from plantcast.sources.feed import MESSAGE_SCHEMA
from plantcast.sources.tables import read_table
from plantcast.storage.incremental import IncrementalTable
from plantcast.streaming.demand import ItemMasterUpdates, WeeklyDemandUpdates
from plantcast.streaming.ingestion import ExtractIngestion, FeedIngestion
from plantcast.streaming.job import StreamJob
from plantcast.streaming.overruns import OverrunAlerts
from plantcast.streaming.series import EligibilityUpdates, ForecastRefresh
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    column_values,
    make_orders,
    query,
    make_record,
    records_table,
    collect_rows,
    table,
)
from tests.odd_rows import HEADER, payload


@pytest.fixture
def run_with_a_stop(spark, folder, monkeypatch):
    """Run a new job instance per batch, failing the second batch after its first write and then retrying it."""
    original_replace = IncrementalTable.replace
    pending_failures = ["batch-1"]

    def replace_then_fail(self, change, *args, **kwargs):
        original_replace(self, change, *args, **kwargs)
        if change in pending_failures:
            pending_failures.clear()
            raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(IncrementalTable, "replace", replace_then_fail)

    def run_batches(
        make_job: Callable[[], StreamJob], *batches: DataFrame
    ) -> StreamJob:
        landing_path = (folder / "landed").path
        for batch_id, batch in enumerate(batches):
            batch.coalesce(1).write.parquet(landing_path, mode="append")
            stream = spark.readStream.schema(batch.schema).parquet(landing_path)
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    make_job().start(stream).awaitTermination()
            make_job().start(stream).awaitTermination()
        return make_job()

    return run_batches


@pytest.fixture
def anchors(spark):
    return table(
        spark,
        [("EAST", datetime(2023, 1, 2, 12))],
        "org string, anchor_ts timestamp_ntz",
    )


def make_messages(spark, *payloads: str | None) -> DataFrame:
    return table(
        spark,
        [(index, datetime(2024, 6, 1), text) for index, text in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_streamed_exports_match_valid_records(spark, data_dir, duck):
    expected = brute_force.valid_records(query(duck, "SELECT * FROM extract_files"))
    assert_same_rows(streams.stream_ingest_extracts(spark, data_dir), expected)


def test_new_bucket_files_are_ingested_exactly_once(folder, tmp_path):
    export_dir = tmp_path / "bucket" / "demand" / "2024"
    export_dir.mkdir(parents=True)
    file_batches = [
        {"a.csv": f"{HEADER}\nEAST,A,2024-01-01,1\nEAST,A,never,1\n"},
        {
            "b b.csv": "Collection_Date,ORG,buyer\n2024-01-02,NORTH,X\n",
            "c.csv": 'org\n"unclosed',
        },
    ]
    for files in file_batches:
        for name, content in files.items():
            (export_dir / name).write_text(content)
        job = ExtractIngestion(folder / "job")
        job.start(stream_bucket(folder / "bucket")).awaitTermination()
    assert column_values(job.result(), "object_name") == [
        "demand/2024/a.csv",
        "demand/2024/b b.csv",
    ]
    assert column_values(job.invalid_records.read(), "collection_date") == ["never"]
    assert column_values(job.skipped_files.read(), "status") == ["malformed"]


def test_feed_records_and_invalid_messages_are_stored_once(
    spark, folder, run_with_a_stop
):
    first_batch = make_messages(spark, payload(uom=None), payload(uom=None), "{")
    second_batch = make_messages(
        spark, payload(uom=None), payload("2020-01-01T00:00:00"), None
    )
    job = run_with_a_stop(lambda: FeedIngestion(folder), first_batch, second_batch)
    assert column_values(job.result(), "uom") == [None, "ea"]
    assert column_values(job.invalid_messages.read(), "payload") == [None, "{"]


def test_late_record_updates_past_week_and_duplicate_is_ignored(
    spark, folder, anchors, run_with_a_stop
):
    first_batch = [
        make_record("a", "2023-01-03", 2.0),
        make_record("A", "2024-05-01", 1.0),
    ]
    second_batch = [
        first_batch[0],
        make_record("A ", "2023-01-09 11:59", 5.0),
        make_record("A", "2023-01-02 11:59"),
        make_record(org="NORTH"),
    ]
    batches = (records_table(spark, rows) for rows in (first_batch, second_batch))
    job = run_with_a_stop(lambda: WeeklyDemandUpdates(folder, anchors), *batches)
    assert sorted(
        job.result().select("week_number", QUANTITY, "records").collect()
    ) == [(1, 7.0, 2), (70, 1.0, 1)]


def test_merge_deliveries_applies_each_delivery_exactly_once(spark, folder, anchors):
    records = records_table(
        spark,
        [make_record(run_period=period) for period in (None, 202404, 202405, 202406)],
    )
    for _ in range(2):
        weekly_df = merge_deliveries(records, WeeklyDemandTable(folder, anchors))
        assert weekly_df.select(QUANTITY, "records", "base_qty").collect() == [
            (4.0, 4, 2.0)
        ]
    new_records = records_table(
        spark, [make_record(run_period=period) for period in (202407, 202408, 202409)]
    )
    assert column_values(
        merge_deliveries(
            records.union(new_records), WeeklyDemandTable(folder, anchors)
        ),
        "records",
    ) == [7]


def test_series_lose_and_regain_eligibility_as_lookback_window_moves(
    spark, folder, run_with_a_stop
):
    # The three-month cutoff for 30 May 23:00 is 29 February 23:00, but two hours later it is 29 February 01:00.
    first_batch = make_orders(10, "FADING", "2024-02-01") + make_orders(
        10, "LEAP", "2024-02-29 12:00"
    )
    first_batch += make_orders(9, "GROWING", "2023-09-01")
    second_batch = [make_record("GROWING", "2024-05-30 23:00"), *first_batch[:3]]
    third_batch = [make_record("NO DEMAND", "2024-05-31 01:00", 0.0)]
    batches = (
        records_table(spark, rows) for rows in (first_batch, second_batch, third_batch)
    )
    job = run_with_a_stop(lambda: EligibilityUpdates(folder), *batches)
    counts = job.result().select("item_code", "recent_records", "order_frequency")
    assert sorted(counts.collect()) == [("GROWING", 1, 10), ("LEAP", 10, 10)]


def test_refresh_advances_forecast_horizon_and_drops_started_weeks(
    spark, folder, data_dir, run_with_a_stop
):
    history = records_table(spark, make_orders(10, "b", "2024-03-04", org="Y9"))
    bundle = ModelBundle(read_table(spark, data_dir, "saved_models"))
    batches = make_messages(spark, payload("2024-05-20T00:00:00")), make_messages(
        spark, payload("2024-05-27T00:00:00")
    )
    job = run_with_a_stop(lambda: ForecastRefresh(folder, history, bundle), *batches)
    assert column_values(job.result(), "week_number") == [14, 15, 16, 17]


def test_older_record_flags_conflict_without_overwriting_latest(
    spark, folder, run_with_a_stop
):
    first_batch = [
        make_record("A", "2024-05-01", description="new"),
        make_record("B"),
        make_record("C", "2024-01-01"),
    ]
    second_batch = [
        make_record("A", "2024-01-01", description="old"),
        make_record("C", "2024-05-01", description=None),
    ]
    job = run_with_a_stop(
        lambda: ItemMasterUpdates(folder),
        records_table(spark, first_batch),
        records_table(spark, second_batch),
    )
    items = job.result().select("item_code", "description", "conflicted")
    assert sorted(items.collect()) == [
        ("A", "new", True),
        ("B", "bolt", False),
        ("C", None, False),
    ]


def test_late_record_backdates_alert_without_duplicating_it(
    spark, folder, run_with_a_stop
):
    forecast = ("2024-04-22 05:00:00", "Y9", "B", "1", "2024-04-29", "10")
    published = table(
        spark, [forecast], ", ".join(f"{name} string" for name in PUBLISHED_COLUMNS)
    )

    def make_demand_batch(*daily_quantities: tuple[str, int]) -> DataFrame:
        return make_messages(
            spark,
            *(
                payload(f"2024-{day}T00:00:00", **{QUANTITY: quantity})
                for day, quantity in daily_quantities
            ),
        )

    batches = make_demand_batch(
        ("05-02", 10), ("05-04", 1), ("05-06", 99)
    ), make_demand_batch(("04-29", 2), ("05-06", 99))
    (alert,) = collect_rows(
        run_with_a_stop(lambda: OverrunAlerts(folder, published), *batches).result()
    )
    assert (alert["actual_qty"], alert["records"], alert["exceeded_at"]) == (
        13.0,
        3,
        datetime(2024, 5, 2),
    )


def test_bucket_stream_handles_hidden_large_and_unreadable_files(
    folder, tmp_path, run_with_a_stop
):
    (export_dir := tmp_path / "bucket" / "demand").mkdir(parents=True)

    def poll() -> ExtractIngestion:
        job = ExtractIngestion(folder / "job", max_whole_bytes=1000)
        job.start(stream_bucket(folder / "bucket")).awaitTermination()
        return job

    poll()
    for name, record_count in {
        "_hidden 10:30.csv": 1,
        "large.csv": 300,
        "gone.csv": 5,
    }.items():
        (export_dir / name).write_text(HEADER + "\nEAST,A,2024-01-01,1" * record_count)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        poll()
    (export_dir / "gone.csv").unlink()
    poll()
    job = poll()
    assert column_values(job.result(), "record_no", "object_name", "record_no") == [
        1,
        *range(1, 301),
    ]
    assert job.skipped_files.read().collect() == [("demand/gone.csv", "unreadable")]


def test_modified_export_is_retried_only_if_previously_skipped(folder, tmp_path):
    export_dir = tmp_path / "bucket" / "demand"
    valid_csv = f'{HEADER}\nEAST,"A",2024-01-01,1'.encode()
    export_dir.mkdir(parents=True)

    def write_and_poll(mtime: int, **files: bytes) -> ExtractIngestion:
        for name, content in files.items():
            (export_dir / f"{name}.csv").write_bytes(content)
            os.utime(export_dir / f"{name}.csv", (mtime, mtime))
        job = ExtractIngestion(folder / "job")
        job.start(stream_bucket(folder / "bucket")).awaitTermination()
        return job

    # Synthetic corrupt inputs: an upload truncated inside a quoted field, and one with an invalid UTF-8 byte.
    truncated_csv = valid_csv[: valid_csv.rindex(b'"')]
    non_utf8_csv = valid_csv[:-1] + b"\xff"
    write_and_poll(
        1, good=valid_csv, slow=b"", mended=non_utf8_csv, broken=non_utf8_csv
    )
    write_and_poll(1, slow=truncated_csv)
    write_and_poll(2, slow=valid_csv, mended=valid_csv, good=valid_csv)
    job = write_and_poll(3, slow=valid_csv + b"\n")
    assert column_values(job.result(), "object_name") == [
        f"demand/{name}.csv" for name in ("good", "mended", "slow")
    ]
    assert sorted(job.skipped_files.read().collect()) == [
        ("demand/broken.csv", "unreadable"),
        ("demand/mended.csv", "unreadable"),
        ("demand/slow.csv", "empty"),
        ("demand/slow.csv", "malformed"),
    ]


def test_refresh_rescores_only_series_affected_by_batch(
    spark, folder, data_dir, run_with_a_stop
):
    history = [
        row
        for item in "abc"
        for day in ("2024-01-01", "2024-05-20")
        for row in make_orders(5, item, day, org="Y9")
    ]
    bundle = ModelBundle(read_table(spark, data_dir, "saved_models"))
    batches = (
        make_messages(spark, payload("2024-05-21T00:00:00", item_code=item))
        for item in "ab"
    )
    job = run_with_a_stop(
        lambda: ForecastRefresh(folder, records_table(spark, history), bundle), *batches
    )
    assert column_values(job.forecasts.changed_by("batch-1"), "item_code") == ["B"]
    assert column_values(job.result(), "item_code") == sorted("ABC" * 4)
