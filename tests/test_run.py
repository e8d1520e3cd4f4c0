"""End-to-end tests from CSV exports to the published forecast."""

import re
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plantcast.cli import main
from plantcast.run import (
    RETRAIN,
    ForecastRun,
    csv_source,
    inferred_csv_source,
    backfill_runs,
    table_source,
)
from plantcast.schema import PUBLISHED_COLUMNS, QUANTITY
from plantcast.settings import BoostingSettings, ModelSettings
from plantcast.sinks.csv_export import read_runs
from plantcast.sinks.forecast_table import ForecastTable
from plantcast.sources.tables import read_table
from plantcast.storage.folders import Folder
from plantcast.storage.versions import VersionedFolder
from plantcast.storage.warehouse import embedded_warehouse
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    column_values,
    query,
    make_record,
    records_table,
    run_named_query,
    use_records,
)
from tests.odd_rows import HEADER
from tests.test_forecasting import add_week_start_dates

RUN_TIME = datetime(2024, 6, 4, 5)
FAST_MODEL_SETTINGS = ModelSettings(boosting=BoostingSettings(trees=2))


def make_forecast_table(folder: Folder) -> ForecastTable:
    return ForecastTable(
        embedded_warehouse(folder.spark, uuid.uuid4().hex), folder / "set_aside"
    )


def cast_to_strings(df):
    return df.select(*(F.col(name).cast("string") for name in PUBLISHED_COLUMNS))


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory) -> ForecastRun:
    """Return a completed run with retraining on twelve weeks of data for three items in two plants."""
    root = tmp_path_factory.mktemp("run")
    (root / "bucket" / "demand").mkdir(parents=True)
    for org in ("017", "NORTH"):
        days = [date(2024, 3, 4) + timedelta(weeks=week) for week in range(12)]
        lines = [
            f"{org},I{item},{day},{10 * item + day.day % 3},a.b,x,ea,1,1"
            for item in (1, 2, 3)
            for day in days
        ]
        (root / "bucket" / "demand" / f"{org}.csv").write_text(
            "\n".join([HEADER, *lines])
        )
    folder = Folder(spark, str(root))
    run = ForecastRun(
        csv_source(folder / "bucket"),
        folder / "models",
        folder,
        make_forecast_table(folder),
        RUN_TIME,
        FAST_MODEL_SETTINGS,
    )
    run.execute(RETRAIN)
    return run


def test_completed_run_publishes_rows_exactly_once(first_run):
    forecast_df = first_run.execute(RETRAIN)
    assert forecast_df.columns == PUBLISHED_COLUMNS
    assert (
        column_values(forecast_df, "week_number", "org", "item_code", "week_number")
        == [13, 14, 15, 16] * 6
    )
    assert min(column_values(forecast_df, "start_week_date")) == date(2024, 5, 27)
    assert min(column_values(forecast_df, QUANTITY)) >= 0
    assert_same_rows(first_run.table.read(), cast_to_strings(forecast_df))
    file_name = F.lit("forecast_2024-06-04_05-00-00.csv")
    assert_same_rows(
        read_runs(first_run.output),
        cast_to_strings(forecast_df).withColumn("file_name", file_name),
    )


def test_routine_run_resumes_after_failure_and_reproduces_forecast(
    first_run, folder, monkeypatch
):
    run = replace(first_run, output=folder, table=make_forecast_table(folder))
    bundle_before = first_run.models.names()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ForecastTable, "load", raise_interrupted)
        run.execute()
    forecast_df = replace(run, source=raise_interrupted).execute(mode=7)
    assert_same_rows(cast_to_strings(forecast_df), first_run.table.read())
    assert_same_rows(run.table.read(), cast_to_strings(forecast_df))
    assert_same_rows(read_runs(folder).drop("file_name"), cast_to_strings(forecast_df))
    assert first_run.models.names() == bundle_before


def test_saved_anchors_preserve_week_numbers_when_old_records_are_removed(
    first_run, folder
):
    records = (
        VersionedFolder(first_run.work / "records")
        .read()
        .filter("collection_date >= '2024-03-18'")
    )
    run = replace(
        first_run,
        source=table_source(records),
        output=folder,
        table=None,
        saved_anchors=True,
    )
    assert_same_rows(cast_to_strings(run.execute()), first_run.table.read())


def test_cli_publishes_forecast(first_run, folder):
    table = make_forecast_table(folder)
    path_args = [
        "--bucket",
        f"{first_run.output.path}/bucket",
        "--models",
        first_run.models.path,
        "--output",
        folder.path,
    ]
    main(
        [
            *path_args,
            "--horizon",
            "6",
            "--run-time",
            "2024-06-11 05:00:00",
            "--jdbc-url",
            table.warehouse.url,
        ]
    )
    assert table.read().groupBy("run_date").count().collect() == [
        ("2024-06-11 05:00:00", 36)
    ]


def test_exports_with_other_date_formats_produce_same_forecast(
    first_run, folder, tmp_path
):
    (tmp_path / "demand").mkdir()
    for export in Path(first_run.output.path, "bucket", "demand").iterdir():
        (tmp_path / "demand" / export.name).write_text(
            re.sub(r"(\d+)-(\d+)-(\d+)", r"\3/\2/\1", export.read_text())
        )
    path_args = [
        "--bucket",
        folder.path,
        "--models",
        first_run.models.path,
        "--output",
        folder.path,
    ]
    main([*path_args, "--infer-types", "--run-time", first_run.run_date])
    assert_same_rows(read_runs(folder), read_runs(first_run.output))


@pytest.mark.parametrize(
    "option", ["--horizon=0", "--train-window=-3", "--trees=0", "--drop"]
)
def test_cli_fails_fast_on_invalid_options(option):
    with pytest.raises(SystemExit, match="2"):
        main(["--records", "in", "--models", "models", "--output", "out", option])


def test_run_without_eligible_series_produces_empty_output(spark, folder, tmp_path):
    source = table_source(records_table(spark, [make_record()]))
    run = ForecastRun(
        source,
        folder / "models",
        folder,
        make_forecast_table(folder),
        RUN_TIME,
        FAST_MODEL_SETTINGS,
    )
    assert run.execute(RETRAIN).count() == run.table.read().count() == 0
    (part_file,) = tmp_path.glob("forecast_*.csv/part-*")
    assert part_file.read_text() == ",".join(PUBLISHED_COLUMNS) + "\n"


def test_type_inference_quarantines_unparseable_quantities_and_dates(folder, tmp_path):
    (tmp_path / "demand").mkdir()
    lines = [
        "P,A,25/04/2024,05",
        "P,B,25/04/2024,tbd",
        "P,C,never,1",
        "P,D,25/04/2024,",
    ]
    (tmp_path / "demand" / "a.csv").write_text("\n".join([HEADER, *lines]))
    assert column_values(
        inferred_csv_source(folder)(folder), QUANTITY, "item_code"
    ) == [5.0, None]
    quarantined = VersionedFolder(folder / "invalid_records").read()
    assert column_values(quarantined, "problem", "item_code") == [
        "bad_quantity",
        "bad_date",
    ]


def test_backfill_uses_point_in_time_data_and_is_idempotent(
    spark, data_dir, duck, folder
):
    records, saved_models = query(duck, "SELECT * FROM purchase_records"), query(
        duck, "SELECT * FROM saved_models"
    )
    missed_run_time = datetime(2024, 4, 29, 5)
    published_run_time = datetime(2024, 5, 13, 5)
    use_records(
        duck,
        [
            row
            for row in records
            if row["collection_date"] and row["collection_date"] <= missed_run_time
        ],
    )
    forecasts = brute_force.forecast(
        run_named_query(duck, "weekly_panel"),
        [m for m in saved_models if m["trained_at"] <= missed_run_time],
    )
    expected = [
        {"run_date": str(missed_run_time)} | row
        for row in add_week_start_dates(forecasts, run_named_query(duck, "plant_spans"))
    ]

    table = make_forecast_table(folder)
    data_folder = Folder(spark, data_dir)
    table.load(
        spark.range(1).select(
            *(F.lit(str(published_run_time)).alias(name) for name in PUBLISHED_COLUMNS)
        )
    )
    for _ in range(2):
        history = read_table(spark, data_dir, "purchase_records")
        assert_same_rows(
            backfill_runs(
                history,
                [published_run_time, missed_run_time],
                data_folder / "saved_models.parquet",
                folder,
                table,
            ),
            expected,
        )
        assert (
            table.read().count() - 1 == read_runs(folder).count() == len(expected) > 0
        )
