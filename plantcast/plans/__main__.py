"""Run a built-in job: `python -m plantcast.plans JOB DATA_DIR`. Use `--help` to list the jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantcast.cli import log_progress
from plantcast.plans import (
    forecasting,
    ingestion,
    preparation,
    publishing,
    reporting,
    streams,
    training,
)
from plantcast.storage.scratch import JOB_FOLDER_SETTING

# CLI options for job-specific parameters, beyond the Spark session and data directory.
_OPTIONS = {
    "trees": {"type": int, "help": "trees per model (%(default)s)"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the time that the run is published under (now)",
    },
    "factor": {
        "type": float,
        "help": "how many times the median an order must exceed (%(default)s)",
    },
}


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in (
            ingestion,
            preparation,
            training,
            forecasting,
            publishing,
            reporting,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, then write or display its result."""
    parser = argparse.ArgumentParser(
        prog="python -m plantcast.plans", description="Run one ready-made job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        subparser.add_argument(
            "--folder",
            help="where the job stores its work; name it again to resume after a stop",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, **_OPTIONS[parameter.name]
            )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    log_progress()
    spark = SparkSession.builder.appName("plantcast").getOrCreate()
    if args.folder:
        spark.conf.set(JOB_FOLDER_SETTING, args.folder)
    job_kwargs = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
