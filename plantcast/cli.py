"""Command-line interface: `plantcast [MODE] ...` executes a single forecast run."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from plantcast.run import (
    RETRAIN,
    ForecastRun,
    csv_source,
    inferred_csv_source,
    sql_source,
    table_source,
    train,
)
from plantcast.settings import FEATURE_SETS, HORIZON, BoostingSettings, ModelSettings
from plantcast.sinks.forecast_table import DEFAULT_TABLE, ForecastTable
from plantcast.sources.extracts import EXPORT_PREFIX
from plantcast.storage.folders import Folder
from plantcast.storage.warehouse import JdbcWarehouse


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="plantcast", description="Forecast and publish weekly demand."
    )
    parser.add_argument(
        "mode",
        nargs="?",
        type=int,
        default=0,
        help=f"{RETRAIN} retrains first; any other does not",
    )
    parser.add_argument("--models", required=True, help="folder of the model bundle")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the CSV output and the run's reports",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="give a stopped run's time to finish it",
    )

    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--bucket", help="read CSV exports from this bucket or folder"
    )
    source_group.add_argument("--records", help="read this Parquet table")
    source_group.add_argument("--source-table", help="read this warehouse table")
    parser.add_argument(
        "--prefix",
        default=EXPORT_PREFIX,
        help="where the exports lie in the bucket (%(default)s)",
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="guess each export's types and date format",
    )

    model_group = parser.add_argument_group("models")
    model_group.add_argument(
        "--horizon", type=int, default=HORIZON, help="weeks to forecast (%(default)s)"
    )
    model_group.add_argument(
        "--features",
        choices=FEATURE_SETS,
        default="standard",
        help="what to train on (%(default)s)",
    )
    model_group.add_argument(
        "--trees",
        type=int,
        default=BoostingSettings.trees,
        help="trees per model (%(default)s)",
    )
    model_group.add_argument(
        "--train-window", type=int, help="train on this many of the latest weeks only"
    )
    model_group.add_argument(
        "--saved-anchors",
        action="store_true",
        help="number the weeks as the saved models did",
    )
    model_group.add_argument(
        "--train-only",
        action="store_true",
        help="retrain and save the models, but do not forecast",
    )

    jdbc_group = parser.add_argument_group("warehouse")
    jdbc_group.add_argument(
        "--jdbc-url", help="without it, the forecast is published as CSV only"
    )
    jdbc_group.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file with the user, password and the like",
    )
    jdbc_group.add_argument(
        "--connections",
        type=int,
        default=JdbcWarehouse.connections,
        help="at once (%(default)s)",
    )
    jdbc_group.add_argument(
        "--table", default=DEFAULT_TABLE, help="the forecast table (%(default)s)"
    )
    jdbc_group.add_argument(
        "--drop",
        action="store_true",
        help="replace the forecast table instead of adding to it",
    )

    args = parser.parse_args(argv)
    if (args.source_table or args.drop) and not args.jdbc_url:
        parser.error("--source-table and --drop need --jdbc-url")
    try:
        args.settings = ModelSettings(
            features=FEATURE_SETS[args.features],
            boosting=BoostingSettings(trees=args.trees),
            horizon=args.horizon,
            train_window=args.train_window,
        )
    except ValueError as error:
        parser.error(str(error))
    return args


def log_progress() -> None:
    """Enable INFO-level progress logging for plantcast."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantcast").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the forecast or training job specified by the command-line arguments."""
    args = parse_arguments(argv)
    log_progress()
    spark = SparkSession.builder.appName("plantcast").getOrCreate()

    output = Folder(spark, args.output)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    warehouse = (
        JdbcWarehouse(spark, args.jdbc_url, properties, args.connections)
        if args.jdbc_url
        else None
    )
    if args.bucket:
        read_exports = inferred_csv_source if args.infer_types else csv_source
        source = read_exports(Folder(spark, args.bucket), args.prefix)
    elif args.records:
        source = table_source(spark.read.parquet(args.records))
    else:
        source = sql_source(warehouse, args.source_table)
    table = (
        ForecastTable(warehouse, output / "set_aside", args.table)
        if warehouse
        else None
    )
    model_dir = Folder(spark, args.models)
    settings = args.settings
    run = ForecastRun(
        source,
        model_dir,
        output,
        table,
        args.run_time,
        settings,
        args.drop,
        args.saved_anchors,
    )
    if args.train_only:
        train(source, model_dir, run.work, settings)
    else:
        run.execute(args.mode)
