"""Standardization of numeric features using the mean and population standard deviation."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import ZERO_TOLERANCE


def fit_scaler(numeric_features: list[str]) -> Column:
    """Return an aggregate expression listing each feature's `mean` and `scale`. Constant features get a scale of 1."""
    struct_exprs = (
        f"""named_struct(
            'feature', '{name}',
            'mean', if(abs(avg({name})) < {ZERO_TOLERANCE}, 0D, avg({name})),
            'scale', if(stddev_pop({name}) < {ZERO_TOLERANCE}, 1D, stddev_pop({name})))"""
        for name in numeric_features
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def standardized_names(numeric_features: list[str]) -> list[str]:
    """Return the standardized column name for each feature."""
    return [f"z_{name}" for name in numeric_features]


def standardize(df: DataFrame, numeric_features: list[str]) -> DataFrame:
    """Add standardized feature columns. `df` must have a `scaler` column fitted on the same feature list."""
    z_score_sql = (
        f"if(abs(x - s.mean) < {ZERO_TOLERANCE} * s.scale, 0D, (x - s.mean) / s.scale)"
    )
    return (
        df.withColumn(
            "z",
            F.expr(
                f"zip_with(array({', '.join(numeric_features)}), scaler, (x, s) -> {z_score_sql})"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"z[{index}]")
                for index, name in enumerate(standardized_names(numeric_features))
            }
        )
        .drop("z")
    )


def standardize_values(values: np.ndarray, mean: float, scale: float) -> np.ndarray:
    """Standardize the values of a single feature. This is the NumPy equivalent of `standardize`."""
    return np.where(
        np.abs(values - mean) >= ZERO_TOLERANCE * scale, (values - mean) / scale, 0.0
    )


def plant_scalers(df: DataFrame, numeric_features: list[str]) -> DataFrame:
    """Return one row per plant with its training row count and fitted `scaler`."""
    return df.groupBy("org").agg(
        F.count("*").alias("train_rows"), fit_scaler(numeric_features).alias("scaler")
    )


def scaler_statistics(df: DataFrame, numeric_features: list[str]) -> DataFrame:
    """Return the scaler statistics as one row per plant and feature."""
    stats_df = plant_scalers(df, numeric_features).select(
        "org", "train_rows", F.inline("scaler")
    )
    return stats_df.select("org", "feature", "train_rows", "mean", "scale")
