"""Round-trip tests for CSV outputs and warehouse tables."""

import csv
import math
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plantcast.plans import inputs, publishing
from plantcast.schema import PUBLISHED_COLUMNS, QUANTITY, SchemaError
from plantcast.sinks.csv_export import export_runs
from plantcast.sinks.current_forecast import merge_runs
from plantcast.sinks.forecast_table import ForecastTable
from plantcast.sources.sql_table import ingest_table
from plantcast.storage.versions import VersionedFolder
from plantcast.storage.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    embedded_warehouse,
)
from tests import odd_rows
from tests.helpers import (
    assert_same_rows,
    column_values,
    query,
    make_record,
    records_table,
    settings,
    table,
)

TEXT_SCHEMA = ", ".join(f"{name} string" for name in PUBLISHED_COLUMNS)
RUN_DATE = "2024-06-04 05:00:00"
ROW = (RUN_DATE, "017", "A ", "9", "2024-06-03", "1.5")


@pytest.fixture
def published(duck):
    return query(duck, "SELECT * FROM published_forecasts")


@pytest.fixture
def database(spark):
    return embedded_warehouse(spark, uuid.uuid4().hex)


@pytest.fixture(params=["jdbc", "catalog"])
def forecast_table(request, folder, database):
    warehouse = (
        database
        if request.param == "jdbc"
        else CatalogWarehouse(folder, f"test_{uuid.uuid4().hex}")
    )
    return ForecastTable(warehouse, folder / "set_aside")


def test_csv_export_round_trips_every_run_with_a_valid_date(spark, data_dir, published):
    expected = []
    for row in published:
        try:
            name = datetime.strptime(row["run_date"], "%Y-%m-%d %H:%M:%S").strftime(
                "forecast_%Y-%m-%d_%H-%M-%S.csv"
            )
        except ValueError:
            continue
        expected.append(
            {
                "file_name": name,
                **{column: text or None for column, text in row.items()},
            }
        )
    assert_same_rows(publishing.publish_forecast_csv(spark, data_dir), expected)


def test_csv_part_files_have_headers_and_are_globally_sorted(
    spark, data_dir, folder, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_runs(inputs.published_forecasts(spark, data_dir), folder)
    outputs = list(tmp_path.glob("forecast_*.csv"))
    assert len(list(tmp_path.glob("forecast_*.csv/part-*"))) > len(outputs) > 1
    for output in outputs:
        sort_keys = []
        for part in sorted(output.glob("part-*")):
            with part.open(newline="", encoding="utf-8") as file:
                header, *rows = csv.reader(file)
            assert header == PUBLISHED_COLUMNS
            sort_keys += [(row[1], row[2], int(row[3])) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_append_and_replace_keep_text_unchanged(spark, data_dir, published):
    latest_run_date = max(row["run_date"] for row in published)
    valid_rows = [
        row
        for row in published
        if all(text is not None and len(text) <= 255 for text in row.values())
    ]
    latest_rows = [row for row in valid_rows if row["run_date"] == latest_run_date]
    assert_same_rows(
        publishing.publish_forecast_append(spark, data_dir), valid_rows + latest_rows
    )
    assert_same_rows(publishing.publish_forecast_replace(spark, data_dir), latest_rows)


def test_load_creates_appends_replaces_and_quarantines_invalid_rows(
    spark, forecast_table
):
    invalid_rows = [(*ROW[:5], None), (*ROW[:5], "9" * 256)]
    run_df = table(spark, [ROW, ROW, *invalid_rows], TEXT_SCHEMA)
    for drop, expected_count in [(True, 2), (False, 4), (True, 2)]:
        assert forecast_table.load(run_df, drop) == 2
        assert forecast_table.read().collect() == [ROW] * expected_count
    assert set(
        spark.read.parquet(f"{forecast_table.set_aside.path}/*").collect()
    ) == set(invalid_rows)


def test_retrying_a_run_does_not_duplicate_rows(spark, forecast_table):
    forecast_table.load_once(table(spark, [ROW], TEXT_SCHEMA), RUN_DATE)
    forecast_table.load_once(
        table(spark, [ROW, (*ROW[:3], "10", "2024-06-10", "0.0")], TEXT_SCHEMA),
        RUN_DATE,
    )
    assert column_values(forecast_table.read(), "week_number") == ["10", "9"]


def test_failed_load_leaves_table_unchanged(spark, forecast_table):
    forecast_table.load(table(spark, [ROW], TEXT_SCHEMA))
    too_long_df = table(spark, [ROW] * 7 + [(*ROW[:5], "9" * 256)], TEXT_SCHEMA)
    with pytest.raises(Exception, match="255"):
        forecast_table.warehouse.load_text(too_long_df, forecast_table.name)
    assert forecast_table.read().collect() == [ROW]


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, database, monkeypatch):
    original_write = JdbcWarehouse.write
    monkeypatch.setattr(
        JdbcWarehouse,
        "write",
        lambda self, df, *args, **kwargs: original_write(
            self, df.union(df), *args, **kwargs
        ),
    )
    database.load_text(table(spark, [ROW, ROW], TEXT_SCHEMA), "forecasts")
    assert database.read("forecasts").collect() == [ROW, ROW]
    tables_df = database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert column_values(tables_df, "TABLENAME") == ["FORECASTS"]


def test_rejects_sql_injection_in_table_names(database):
    with pytest.raises(ValueError, match="table name"):
        database.read("a; DROP TABLE b")


def test_sql_table_is_ingested_unchanged_by_parallel_readers(spark, database, folder):
    rows = [
        row for row in odd_rows.purchase_records() if math.isfinite(row[QUANTITY] or 0)
    ]
    records_df = records_table(spark, [*rows, make_record(description=" é\n" * 20_000)])
    database.write(
        records_df.toDF(*(name.upper() for name in records_df.columns)), "PURCHASES"
    )
    assert (
        database.read("PURCHASES", "run_no").rdd.getNumPartitions()
        == database.connections
    )
    assert_same_rows(ingest_table(database, "PURCHASES", folder), records_df)

    database.write(records_df.drop("run_no").limit(1), "THIN")
    with pytest.raises(SchemaError, match="run_no"):
        ingest_table(database, "THIN", folder)


def test_timestamps_are_independent_of_jvm_time_zone(spark, database):
    # The first timestamp is ambiguous in Berlin: it occurs twice when daylight saving time ends.
    timestamps = ["2023-10-29 02:30:00", "2024-01-01 00:00:00.000001"]
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Berlin"))
    try:
        database.write(
            records_table(spark, [make_record(at=ts) for ts in timestamps]).select(
                "collection_date"
            ),
            "TIMES",
        )
        database.execute(*(f"INSERT INTO TIMES VALUES ('{ts}')" for ts in timestamps))
        assert column_values(database.read("TIMES"), "collection_date") == sorted(
            map(datetime.fromisoformat, timestamps * 2)
        )
    finally:
        timezone_cls.setDefault(original_timezone)


def test_merge_runs_is_order_independent_and_idempotent(spark, folder):
    newer_df = table(spark, [ROW, (*ROW[:5], "nan")], TEXT_SCHEMA)
    older_df = table(
        spark, [(*ROW[:5], "7"), (*ROW[:4], "2024-05-27", "8")], TEXT_SCHEMA
    )
    older_df = older_df.withColumn("run_date", F.lit("2024-05-20 05:00:00"))
    merge_runs(newer_df, folder)
    assert column_values(
        merge_runs(older_df.union(newer_df), folder), QUANTITY, "start_week_date"
    ) == [8.0, 1.5]
    assert column_values(
        VersionedFolder(folder / "unusable_rows").read(), QUANTITY
    ) == ["nan"]
