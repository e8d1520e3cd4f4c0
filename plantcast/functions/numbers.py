"""Floating-point guards and error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are floating-point noise.
ZERO_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. NaN is false because Spark sorts it above infinity."""
    return F.abs(value) < math.inf


def is_positive(col_name: str) -> Column:
    """Check whether a column is finite and positive, using two comparisons that support predicate pushdown."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below `ZERO_TOLERANCE` with exactly 0."""
    return F.call_function("if", F.abs(value) < ZERO_TOLERANCE, F.lit(0.0), value)


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square."""
    return F.sqrt(F.avg(value * value))


def error_metrics(predicted_col: str, actual_col: str) -> list[Column]:
    """Return aggregate expressions for `rmse`, `mae` and `bias`. A positive bias indicates overprediction."""
    error = F.col(predicted_col) - F.col(actual_col)
    return [
        snap_to_zero(root_mean_square(error)).alias("rmse"),
        snap_to_zero(F.least(F.avg(F.abs(error)), root_mean_square(error))).alias(
            "mae"
        ),
        snap_to_zero(F.avg(error)).alias("bias"),
    ]


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum `count_col` over the rows matching `condition`. Other rows contribute 0."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))
