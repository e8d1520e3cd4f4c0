"""Build the dense weekly panel and its features by exploding one history row per series.

Lags and rolling means index into the series' `demand` array, so the weekly rows need no sort, window or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.numbers import snap_to_zero
from plantcast.operators.ordering import GroupOrder
from plantcast.schema import QUANTITY, SERIES_KEY
from plantcast.settings import HORIZON, STANDARD_FEATURES, FeatureSettings
from plantcast.storage.scratch import materialize

PANEL_COLUMNS = [*SERIES_KEY, "week_number", QUANTITY, "uom", "cn_2"]

# Orders items within a panel. A backtest has several panels per plant, each with a different `last_week`.
PANEL_ITEM_ORDER = GroupOrder(["org", "last_week"], "item_code")

SERIES_PER_TASK = 50_000

# Spark codegen emits one method for all features, and the JVM does not JIT-compile very large methods. To keep it
# small, each quantity is looked up only once, and windows longer than this many weeks are summed in a loop.
_MAX_UNROLLED_WEEKS = 16


@dataclass(frozen=True)
class FeatureWeeks:
    """A week range of a feature table, held as one row per series until it is exploded.

    Series-level joins and filters are much cheaper on `series` than on the exploded weekly rows.
    """

    series: DataFrame
    settings: FeatureSettings
    first: Column
    last: Column
    tasks: int

    @classmethod
    def of(
        cls, histories: DataFrame, settings: FeatureSettings, horizon: int
    ) -> "FeatureWeeks":
        """Create a range from week 1 to the end of the horizon."""
        if settings.carry_warmup:
            warmup_means = _preceding_item_means(histories, settings, horizon)
            histories = materialize(
                histories.join(warmup_means, [*SERIES_KEY, "last_week"])
            )
        return cls(
            histories,
            settings,
            F.lit(1),
            F.col("last_week") + horizon,
            _task_count(histories),
        )

    def for_series(self, series: DataFrame) -> "FeatureWeeks":
        """Return a copy with the same week range over a DataFrame derived from `self.series`."""
        return replace(self, series=series)

    def is_live(self, week: Column) -> Column:
        """Return the `is_live` flag: 1 once `week` minus the feature delay reaches the first demand week, else 0."""
        return (week - self.settings.delay >= F.col("first_week")).cast("int")

    def rows(self, range_columns: Sequence[str] = ()) -> DataFrame:
        """Explode to one row per series and week and compute the features. Extra series columns pass through.

        Series are partitioned round-robin, or range-partitioned and sorted by `range_columns` if given.
        """
        quantities = {
            f"y{lag}": _lagged_quantity(lag)
            for lag in range(self.settings.lookback + 1)
        }
        numeric_features = {
            name: F.expr(sql)
            for name, sql in _feature_sql_expressions(self.settings).items()
        }
        return (
            _explode_weeks(
                self.series, self.first, self.last, self.tasks, range_columns
            )
            .withColumns(quantities)
            .withColumns(
                {
                    QUANTITY: F.col("y0"),
                    **numeric_features,
                    "is_live": self.is_live(F.col("week_number")),
                }
            )
            .withColumns({name: snap_to_zero(F.col(name)) for name in numeric_features})
            .drop("demand", "position", "first_week", "carried", *quantities)
        )


def weekly_panel(histories: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row per series and week from week 1 through the horizon, zero-filling missing and future weeks."""
    weeks = _explode_weeks(
        histories, F.lit(1), F.col("last_week") + horizon, _task_count(histories)
    )
    return weeks.withColumn(QUANTITY, _lagged_quantity(0)).select(PANEL_COLUMNS)


def feature_columns(settings: FeatureSettings = STANDARD_FEATURES) -> list[str]:
    """Return the feature table's column names: the panel columns followed by the features."""
    return [
        *PANEL_COLUMNS,
        *(name for name in settings.numeric if name not in PANEL_COLUMNS),
        "is_live",
    ]


def feature_table(
    histories: DataFrame,
    settings: FeatureSettings = STANDARD_FEATURES,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build the weekly panel through the horizon with lags, rolling means, percent changes, seasonality and `is_live`."""
    return (
        FeatureWeeks.of(histories, settings, horizon)
        .rows()
        .select(feature_columns(settings))
    )


def training_weeks(
    histories: DataFrame,
    settings: FeatureSettings = STANDARD_FEATURES,
    horizon: int = HORIZON,
    train_window: int | None = None,
    test_weeks: int | None = None,
) -> FeatureWeeks:
    """Return the training range of the feature table. Weeks outside it are never generated.

    Args:
        train_window: Number of most recent weeks to keep. 0 or None keeps all weeks.
        test_weeks: Number of weeks to hold out from the end of the panel. Defaults to the future weeks only.
    """
    end_week = F.col("last_week") + (0 if test_weeks is None else horizon - test_weeks)
    start_week = (
        F.greatest(end_week - train_window + 1, F.lit(1)) if train_window else F.lit(1)
    )
    return replace(
        FeatureWeeks.of(histories, settings, horizon), first=start_week, last=end_week
    )


def _task_count(histories: DataFrame) -> int:
    """Derive the task count from the series count, as exploded data is about 100x the file size Spark sees."""
    return max(
        histories.sparkSession.sparkContext.defaultParallelism,
        histories.count() // SERIES_PER_TASK,
    )


def _explode_weeks(
    series: DataFrame,
    start_week: Column,
    end_week: Column,
    num_partitions: int,
    range_columns: Sequence[str] = (),
) -> DataFrame:
    positions = F.sequence((start_week - 1).cast("int"), (end_week - 1).cast("int"))
    series = series.filter(start_week <= end_week)
    if range_columns:
        partitioned_df = series.repartitionByRange(
            num_partitions, *range_columns
        ).sortWithinPartitions(*range_columns)
    else:
        partitioned_df = series.repartition(num_partitions)
    return partitioned_df.withColumn("position", F.explode(positions)).withColumn(
        "week_number", F.expr("position + 1L")
    )


def _lagged_quantity(lag: int) -> Column:
    """Return the quantity `lag` weeks before the current row, or 0 outside the observed weeks."""
    return F.expr(f"coalesce(get(demand, position - {lag}), 0D)")


def _feature_sql_expressions(settings: FeatureSettings) -> dict[str, str]:
    """Build SQL for the numeric features, where `y0` is the current week's quantity and `yN` is its N-week lag."""
    delay = settings.delay
    angle = f"2 * pi() * week_number / {settings.season_weeks}"
    expressions = {f"lag_{lag}": f"y{lag}" for lag in settings.lags}
    for window in settings.windows:
        if window <= _MAX_UNROLLED_WEEKS:
            total = " + ".join(
                f"y{delay + offset}" for offset in reversed(range(window))
            )
        else:
            total = _window_sum_sql(f"week_number - {delay}", window)
        warmup = (
            f"coalesce(carried.mean_{window}, 0D)" if settings.carry_warmup else "0D"
        )
        current = f"y{delay}"
        previous = f"y{delay + window}"
        expressions[f"rolling_avg_{window}"] = (
            f"if(week_number < {delay + window}, {warmup}, ({total}) / {window})"
        )
        expressions[f"rolling_pct_change_{window}"] = (
            f"if(week_number <= {delay + window}, 0D, if({previous} = 0, double({current} != 0), {current} / {previous} - 1))"
        )
    return expressions | {"week_sin": f"sin({angle})", "week_cos": f"cos({angle})"}


def _window_sum_sql(end_week: str, window: int) -> str:
    """Build SQL that sums demand over a full window. Future weeks are past the end of the array and contribute 0."""
    return f"aggregate(slice(demand, int({end_week} - {window - 1}), {window}), 0D, (total, y) -> total + y)"


def _preceding_item_means(
    histories: DataFrame, settings: FeatureSettings, horizon: int
) -> DataFrame:
    """For each series, return the rolling means of the plant's preceding item in the panel's final week."""
    end_week = f"last_week + {horizon}"
    mean_exprs = (
        f"if({end_week} < {window}, 0D, {_window_sum_sql(end_week, window)} / {window}) AS mean_{window}"
        for window in settings.windows
    )
    blocks = PANEL_ITEM_ORDER.split(
        histories.selectExpr(
            *SERIES_KEY, "last_week", f"struct({', '.join(mean_exprs)}) AS closing"
        )
    )
    return PANEL_ITEM_ORDER.previous(blocks, "carried", F.col("closing")).select(
        *SERIES_KEY, "last_week", "carried"
    )
