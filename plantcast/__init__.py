"""Weekly demand forecasts for every plant and item, from raw purchase records, on Apache Spark."""

from plantcast.settings import (
    BoostingSettings,
    EligibilityRule,
    FeatureSettings,
    ModelSettings,
)

__all__ = ["BoostingSettings", "EligibilityRule", "FeatureSettings", "ModelSettings"]
