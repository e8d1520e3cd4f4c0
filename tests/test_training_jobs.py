"""Tests for the built-in training jobs on raw records, including one plant with hundreds of items."""

import inspect
import math
import random
from statistics import fmean, pstdev

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from plantcast.plans.__main__ import get_jobs
from plantcast.schema import QUANTITY
from plantcast.storage.scratch import JOB_FOLDER_SETTING
from tests import brute_force
from tests.brute_force import group_by
from tests.helpers import connect, settings

ITEMS = {"AV1": 320, "BQ2": 4, "NEW": 3}
LAST_WEEK = 30


@pytest.fixture
def named(spark, folder):
    """Configure and yield the job working folder for a single test."""
    with settings(spark, {JOB_FOLDER_SETTING: folder.path}):
        yield folder


def root_mean_square(values) -> float:
    return math.sqrt(fmean(value * value for value in values))


def reference_fit_metrics(model: dict, rows: list[dict]) -> dict:
    targets = [row[QUANTITY] for row in rows]
    errors = [
        sum(brute_force.contributions(model, row).values()) - row[QUANTITY]
        for row in rows
    ]
    assert root_mean_square(errors) < pstdev(targets)
    metadata = {
        "org": model["org"],
        "train_rows": len(rows),
        "last_week": LAST_WEEK,
        "trees": 2,
    }
    target_stats = {"target_mean": fmean(targets), "target_std": pstdev(targets)}
    return (
        metadata
        | target_stats
        | {"train_rmse": root_mean_square(errors), "train_mae": fmean(map(abs, errors))}
    )


def test_jobs_default_to_1000_trees_and_current_time():
    parameters = [
        parameter
        for job in get_jobs().values()
        for parameter in inspect.signature(job).parameters.values()
    ]
    assert {
        parameter.default for parameter in parameters if parameter.name == "trees"
    } == {1000}
    assert {
        parameter.default for parameter in parameters if parameter.name == "run_time"
    } == {None}
