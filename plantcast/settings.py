"""Settings for series eligibility, feature engineering and model training."""

from dataclasses import dataclass

CATEGORICAL_FEATURES = ("cn_2", "is_live", "item_code", "uom")


def _require_positive(**values: float) -> None:
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class EligibilityRule:
    """A series is forecast if it was ordered within `active_months`, and `min_orders` times in `frequency_months`."""

    active_months: int = 3
    frequency_months: int = 12
    min_orders: int = 10

    def __post_init__(self) -> None:
        _require_positive(**vars(self))


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for building the weekly features.

    Attributes:
        lags: Offsets in weeks of the `lag_*` features.
        windows: Window sizes in weeks of the `rolling_avg_*` and `rolling_pct_change_*` features.
        season_weeks: Period of `week_sin` and `week_cos`.
        include_current: Whether rolling features and `is_live` include the current week. This leaks the target
            during training, and since that week is zero at inference time, it biases forecasts toward zero.
        carry_warmup: Whether a rolling mean with an incomplete window is forward-filled from the last mean of the
            plant's previous item. Otherwise it is 0.
    """

    lags: tuple[int, ...] = (1, 2, 4, 8)
    windows: tuple[int, ...] = (2, 4, 8)
    season_weeks: int = 52
    include_current: bool = True
    carry_warmup: bool = True

    def __post_init__(self) -> None:
        _require_positive(
            lags=min(self.lags, default=0),
            windows=min(self.windows, default=0),
            season_weeks=self.season_weeks,
        )
        if self.carry_warmup and not self.include_current:
            raise ValueError(
                "carry_warmup reads another item's latest weeks, so it needs include_current"
            )

    @property
    def numeric(self) -> list[str]:
        """Names of the numeric features."""
        return [
            "week_number",
            *(f"lag_{lag}" for lag in self.lags),
            *(f"rolling_avg_{window}" for window in self.windows),
            *(f"rolling_pct_change_{window}" for window in self.windows),
            "week_sin",
            "week_cos",
        ]

    @property
    def delay(self) -> int:
        """Offset in weeks between a row and the end of its rolling windows."""
        return 0 if self.include_current else 1

    @property
    def lookback(self) -> int:
        """Number of prior weeks needed to compute one week's features."""
        return max(max(self.lags), max(self.windows) + self.delay)


STANDARD_FEATURES = FeatureSettings()
LEAK_FREE_FEATURES = FeatureSettings(include_current=False, carry_warmup=False)
FEATURE_SETS = {"standard": STANDARD_FEATURES, "leak_free": LEAK_FREE_FEATURES}

# Default forecast horizon in weeks.
HORIZON = 4
# Default number of trees per model.
TREES = 1000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared error loss. Raise `min_leaf_rows` to dampen outliers."""

    trees: int = TREES
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = 43
    min_leaf_rows: int = 1

    def __post_init__(self) -> None:
        _require_positive(
            **{name: value for name, value in vars(self).items() if name != "seed"}
        )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for training and forecasting. A `train_window` of 0 or None uses the full history."""

    rule: EligibilityRule = EligibilityRule()
    features: FeatureSettings = STANDARD_FEATURES
    boosting: BoostingSettings = BoostingSettings()
    horizon: int = HORIZON
    train_window: int | None = None

    def __post_init__(self) -> None:
        _require_positive(horizon=self.horizon, train_window=self.train_window or 1)
