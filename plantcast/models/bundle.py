"""Model persistence: a table with one row per model, always looked up by key rather than by position."""

import json
import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.schema import require_columns
from plantcast.settings import STANDARD_FEATURES, FeatureSettings
from plantcast.storage.folders import Folder
from plantcast.storage.versions import VersionedFolder

logger = logging.getLogger(__name__)

MODEL_COLUMNS = ["base_score", "scaler", "trees"]

# Key columns for per-plant models and for pooled models shared across plants.
PER_PLANT_KEYS = ("org",)
POOLED_KEYS = ("pool",)


def with_model_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """For pooled models, assign every plant to the pool 'all' unless a `pool` column already exists."""
    if keys != POOLED_KEYS or "pool" in df.columns:
        return df
    return df.withColumn("pool", F.when(F.col("org").isNotNull(), "all"))


@dataclass(frozen=True)
class ModelBundle:
    """Boosted-tree models with their scalers.

    Attributes:
        table: The key columns, `base_score`, `scaler` (a list of `feature`, `mean` and `scale`) and `trees`. A tree
            lists its `nodes`, parents before children. Every node has a `value`; a split also has a `feature`, a
            `threshold` in standardized units or a list of `categories`, and the child indices `yes_node` and `no_node`.
        features: The feature settings used to train the models.
        keys: The join keys that match a row to its model.
        categories: The `code` each model used for each `feature` and `category` during training, if available.
    """

    table: DataFrame
    features: FeatureSettings = STANDARD_FEATURES
    keys: tuple[str, ...] = PER_PLANT_KEYS
    categories: DataFrame | None = None

    def __post_init__(self) -> None:
        require_columns(self.table.columns, [*self.keys, *MODEL_COLUMNS])

    @classmethod
    def load(cls, folder: Folder) -> "ModelBundle":
        """Load the latest bundle in `folder`, falling back to a plain Parquet table of standard per-plant models."""
        version = VersionedFolder(folder).current()
        if version is None:
            return cls(folder.spark.read.parquet(folder.path))
        raw_settings = json.loads(version.read_text("settings.json"))
        settings = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in raw_settings.items()
        }
        keys = settings.pop("keys")
        models_dir = version / "models"
        categories_dir = version / "categories"
        categories = (
            folder.spark.read.parquet(categories_dir.path)
            if categories_dir.exists()
            else None
        )
        return cls(
            folder.spark.read.parquet(models_dir.path),
            FeatureSettings(**settings),
            keys,
            categories,
        )

    def save(self, folder: Folder) -> "ModelBundle":
        """Save this bundle to `folder`, replacing the previous version, and return the reloaded bundle."""

        def write(path: str) -> None:
            settings = json.dumps({"keys": self.keys, **asdict(self.features)})
            Folder(folder.spark, path).create_text("settings.json", settings)
            self.table.write.parquet(f"{path}/models")
            if self.categories is not None:
                self.categories.write.parquet(f"{path}/categories")

        VersionedFolder(folder).write(write)
        return self.load(folder)

    def updated_with(self, updates: "ModelBundle") -> "ModelBundle":
        """Return a copy of this bundle with the models from `updates` upserted by key."""
        if (updates.features, updates.keys) != (self.features, self.keys):
            raise ValueError(
                "the models of one bundle must share their feature settings and keys"
            )

        def upsert(old: DataFrame | None, new: DataFrame | None) -> DataFrame | None:
            if old is None:
                return new
            unchanged = old.join(updates.table, list(self.keys), "left_anti")
            return (
                unchanged
                if new is None
                else new.unionByName(unchanged, allowMissingColumns=True)
            )

        table = upsert(self.table, updates.table)
        categories = upsert(self.categories, updates.categories)
        return replace(self, table=table, categories=categories)

    def tree_table(self) -> DataFrame:
        """Return one row per model and tree (numbered from 1), for scoring or auditing in external systems."""
        trees = self.table.select(
            *self.keys,
            "base_score",
            F.size("trees").alias("count"),
            F.posexplode("trees.nodes"),
        )
        tree_columns = (F.col("pos") + 1).alias("tree_no"), F.col("count").alias(
            "trees"
        )
        return trees.select(
            *self.keys, *tree_columns, "base_score", F.col("col").alias("nodes")
        )

    def report_missing(self, plants: DataFrame, target: Folder) -> DataFrame:
        """Save and log the plants that have no matching model and therefore get no forecast."""
        required_keys = with_model_keys(plants, self.keys).select(*self.keys).distinct()
        missing = required_keys.join(self.table, list(self.keys), "left_anti")
        report = VersionedFolder(target / "plants_without_model").replace(missing)
        if examples := report.take(20):
            names = ", ".join("/".join(map(str, key)) for key in sorted(examples))
            logger.warning(
                "plants without a model include %s; all are listed under %s",
                names,
                target.path,
            )
        return report
