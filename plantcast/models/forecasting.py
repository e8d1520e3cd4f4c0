"""Recursive multi-step forecasting, where each week's prediction feeds the next week's features.

A week's features depend only on a short lookback window of its own series. Each series is therefore packed into one
compact row, and the full horizon is forecast in a single pass with no shuffle between weeks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from plantcast.functions.dates import week_start_date
from plantcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from plantcast.models.bundle import ModelBundle, with_model_keys
from plantcast.models.dispatch import ModelTask, apply_models
from plantcast.models.trees import Ensemble, Inputs
from plantcast.operators.features import PANEL_ITEM_ORDER
from plantcast.operators.ordering import BLOCK_COLUMN, GroupOrder
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import CATEGORICAL_FEATURES, HORIZON, FeatureSettings


def forecast(
    histories: DataFrame, bundle: ModelBundle, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the weeks after `last_week` for every series that has a model, clipping negative predictions to 0.

    Each row has the history columns except `demand` and `first_week`, plus `lead_weeks`, `week_number`,
    `start_week_date` and the quantity. The histories only need to cover the lookback window of the bundle's features.
    """
    settings = bundle.features

    def forecast_batch(model: Ensemble, batch: pa.Table) -> pa.Array:
        steps = _iter_recursive_forecasts(model, batch, settings, horizon)
        return _list_per_row(batch, [quantities for _, quantities in steps])

    forecast_df = _run_per_series(
        histories, bundle, horizon, forecast_batch
    ).withColumn("lead_weeks", F.col("slot") + 1)
    return (
        forecast_df.withColumn("week_number", F.col("last_week") + F.col("lead_weeks"))
        .withColumns({"start_week_date": week_start_date(), QUANTITY: F.col("value")})
        .drop("slot", "value")
    )


def explain_forecast(
    histories: DataFrame, bundle: ModelBundle, horizon: int = HORIZON
) -> DataFrame:
    """Decompose each unclipped forecast into additive contributions: a 'base' row and one row per split feature."""
    settings = bundle.features
    components = ["base", *settings.numeric, "org", *CATEGORICAL_FEATURES]

    def explain_batch(model: Ensemble, batch: pa.Table) -> pa.Array:
        weekly_contributions = (
            model.attribute(inputs)
            for inputs, _ in _iter_recursive_forecasts(model, batch, settings, horizon)
        )
        return _list_per_row(
            batch,
            [
                contributions[name]
                for contributions in weekly_contributions
                for name in components
            ],
        )

    contributions_df = _run_per_series(
        histories, bundle, horizon, explain_batch
    ).filter(~F.isnan("value"))
    return contributions_df.select(
        *SERIES_KEY,
        F.expr(f"last_week + 1 + slot div {len(components)}").alias("week_number"),
        F.lit(components)[F.col("slot") % len(components)].alias("feature"),
        snap_to_zero(F.col("value")).alias("contribution"),
    )


def _run_per_series(
    histories: DataFrame, bundle: ModelBundle, horizon: int, model_fn: ModelTask
) -> DataFrame:
    """Apply `model_fn` to get a numeric array per series, then explode the arrays into `slot` and `value`."""
    if horizon < 1:
        raise ValueError(f"horizon must be positive, not {horizon}")
    histories = with_model_keys(histories, bundle.keys)
    passthrough_cols = [
        name for name in histories.columns if name not in ("demand", "first_week")
    ]
    input_df = _with_dependency_chains(histories, bundle, horizon).select(
        *passthrough_cols, "chain"
    )
    results_df = apply_models(
        input_df,
        bundle,
        model_fn,
        passthrough_cols,
        StructField("values", ArrayType(DoubleType())),
    )
    return results_df.select(
        *passthrough_cols, F.posexplode("values").alias("slot", "value")
    )


def _with_dependency_chains(
    histories: DataFrame, bundle: ModelBundle, horizon: int
) -> DataFrame:
    """Add `chain`: the series that each row's forecast depends on, in item order and ending with its own series.

    Most chains contain only the series itself. If a plant's history is shorter than the longest window, the
    carried-over rolling mean includes the preceding item's earlier forecasts, so each warm-up week extends the chain
    by one preceding item.
    """
    settings = bundle.features
    lookback = bundle.features.lookback
    recent_demand = F.slice(
        F.concat(F.array_repeat(F.lit(0.0), lookback), "demand"), -lookback, lookback
    )
    is_live = (F.col("first_week") <= F.col("last_week")).alias("live")
    chain_entry = F.struct(
        "item_code",
        "org",
        "uom",
        "cn_2",
        "last_week",
        is_live,
        recent_demand.alias("recent"),
    )
    independent_df = histories.withColumn("chain", F.array(chain_entry))
    if not settings.carry_warmup:
        return independent_df

    warmup_weeks = F.least(
        max(settings.windows) - 1 - F.col("last_week"), F.lit(horizon)
    )
    item_order = GroupOrder(
        list(dict.fromkeys([*PANEL_ITEM_ORDER.keys, *bundle.keys])),
        PANEL_ITEM_ORDER.order,
    )
    warmup_df = item_order.number(
        item_order.split(histories.filter(warmup_weeks > 0)), "place"
    ).drop(BLOCK_COLUMN)
    last_row = F.max_by(F.struct(*warmup_df.columns), "place")
    chained_df = (
        warmup_df.withColumn(
            "follower", F.explode(F.sequence("place", F.col("place") + warmup_weeks))
        )
        .groupBy(*item_order.keys, "follower")
        .agg(
            F.sort_array(F.collect_list(chain_entry)).alias("chain"),
            last_row.alias("own"),
        )
        .filter(F.col("own.place") == F.col("follower"))
        .select("own.*", "chain")
        .drop("place")
    )
    return independent_df.filter(warmup_weeks <= 0).unionByName(chained_df)


def _iter_recursive_forecasts(
    model: Ensemble, batch: pa.Table, settings: FeatureSettings, horizon: int
) -> Iterator[tuple[Inputs, np.ndarray]]:
    """Yield the inputs and clipped predictions for all chain entries in the batch, one forecast week at a time."""
    chains = batch["chain"].combine_chunks()
    entries = chains.flatten()
    lookback = settings.lookback
    last_week = entries.field("last_week").to_numpy()
    is_live = entries.field("live").to_numpy(zero_copy_only=False)
    categories = {
        name: entries.field(name) for name in ("org", "item_code", "uom", "cn_2")
    }
    observed = entries.field("recent").flatten().to_numpy().reshape(-1, lookback).T
    panel = np.vstack([observed, np.zeros((horizon, len(entries)))])
    has_predecessor = np.diff(chains.value_parent_indices().to_numpy(), prepend=-1) == 0

    for week_index in range(lookback, lookback + horizon):
        carryover_means = {
            window: np.roll(panel[-window:].mean(axis=0), 1)
            * (has_predecessor & (last_week + horizon >= window))
            for window in settings.windows
        }
        inputs = _latest_features(
            panel[: week_index + 1],
            last_week + week_index - lookback + 1,
            carryover_means,
            settings,
        )
        inputs |= categories | {
            "is_live": pa.array(["0", "1"]).take(is_live.astype(int))
        }
        panel[week_index] = np.maximum(model.predict(inputs), 0.0)
        is_live = is_live | (panel[week_index] != 0)
        yield inputs, panel[week_index]


def _latest_features(
    panel: np.ndarray,
    week: np.ndarray,
    carryover_means: dict[int, np.ndarray],
    settings: FeatureSettings,
) -> Inputs:
    """Compute the numeric features defined in `operators.features` for the last row of a weeks-by-series panel."""
    available = panel[: len(panel) - settings.delay]
    angle = 2 * np.pi * week / settings.season_weeks
    features = {
        "week_number": week,
        "week_sin": np.sin(angle),
        "week_cos": np.cos(angle),
    }
    features |= {f"lag_{lag}": panel[-1 - lag] for lag in settings.lags}
    for window in settings.windows:
        current = available[-1]
        previous = available[-1 - window]
        first_full_week = settings.delay + window
        pct_change = np.where(
            previous == 0,
            current != 0,
            current / np.where(previous == 0, 1, previous) - 1,
        )
        features[f"rolling_avg_{window}"] = np.where(
            week < first_full_week,
            carryover_means[window],
            available[-window:].mean(axis=0),
        )
        features[f"rolling_pct_change_{window}"] = np.where(
            week <= first_full_week, 0.0, pct_change
        )
    return {
        name: np.where(np.abs(values) < ZERO_TOLERANCE, 0.0, values)
        for name, values in features.items()
    }


def _list_per_row(batch: pa.Table, entry_values: list[np.ndarray]) -> pa.Array:
    """Convert arrays indexed by chain entry into one list per row, using each chain's last entry (the row's series)."""
    last_entry_indices = (
        np.cumsum(batch["chain"].combine_chunks().value_lengths().to_numpy()) - 1
    )
    values = np.column_stack(
        [column[last_entry_indices] for column in entry_values]
    ).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(entry_values)), values
    )
