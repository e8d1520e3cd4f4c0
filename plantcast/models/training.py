"""Training of scalers and gradient-boosted trees.

Training rows are scaled, encoded and written in one pass, partitioned by model. Each model is then a distributed
MLlib fit that reads only its own partition, so a large plant scales across the cluster while small ones run
concurrently. Models with high-cardinality features are trained by `wide_boosting` instead, which uses its own compact
row format. Each step persists its output to a work directory, and restarting with that directory skips completed steps.
"""

import hashlib
import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plantcast.functions.numbers import snap_to_zero, error_metrics
from plantcast.models.boosting import estimator, read_ensembles, save_ensemble
from plantcast.models.bundle import PER_PLANT_KEYS, ModelBundle, with_model_keys
from plantcast.models.categories import (
    categorical_inputs,
    fit_category_codes,
    encoded_column_names,
    encode_categoricals,
)
from plantcast.models.scaling import fit_scaler, standardize, standardized_names
from plantcast.models.scoring import score
from plantcast.models.wide_boosting import Tree, grow_ensembles
from plantcast.operators.features import FeatureWeeks, training_weeks
from plantcast.schema import QUANTITY
from plantcast.settings import (
    HORIZON,
    STANDARD_FEATURES,
    BoostingSettings,
    FeatureSettings,
)
from plantcast.storage.folders import Folder
from plantcast.storage.scratch import (
    broadcast_if_small,
    enable_checkpoints,
    materialize,
)
from plantcast.storage.versions import VersionedFolder

logger = logging.getLogger(__name__)

ROWS_PER_TASK = 50_000
CONCURRENT_FITS_SETTING = "spark.plantcast.concurrentFits"
CONCURRENT_FITS = 32
# MLlib's training time is quadratic in a feature's cardinality, so models above this limit use `wide_boosting`.
MAX_MLLIB_CATEGORIES = 500


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Persisted training data that can be reused to fit models with different hyperparameters.

    Attributes:
        profiles: One row per model: its keys, `model_id`, scaler, feature cardinalities and training statistics.
        categories: The category-to-code mapping for each model.
        matrix: The scaled and encoded rows of the models trained by MLlib, partitioned by `model_id`.
        weeks: The training data for all models, as one row per series.
    """

    work: Folder
    features: FeatureSettings
    keys: tuple[str, ...]
    profiles: DataFrame
    categories: DataFrame
    matrix: Folder
    weeks: FeatureWeeks

    @classmethod
    def build(
        cls,
        weeks: FeatureWeeks,
        work_dir: Folder,
        keys: tuple[str, ...] = PER_PLANT_KEYS,
    ) -> "TrainingSet":
        """Prepare the training data for one model per distinct value of `keys`."""
        weeks, features = (
            weeks.for_series(with_model_keys(weeks.series, keys)),
            weeks.settings,
        )
        codes_df = VersionedFolder(work_dir / "categories").resume(
            lambda: fit_category_codes(weeks.series, features, keys=keys)
        )

        def build_profiles() -> DataFrame:
            stats_df = (
                weeks.rows()
                .groupBy(*keys)
                .agg(
                    F.min("anchor_ts").alias("anchor_ts"),
                    fit_scaler(features.numeric).alias("scaler"),
                    F.min("week_number").alias("first_train_week"),
                    F.max("week_number").alias("last_train_week"),
                    F.count("*").alias("train_rows"),
                    F.avg(QUANTITY).alias("target_mean"),
                    snap_to_zero(F.stddev_pop(QUANTITY)).alias("target_std"),
                )
            )
            cardinalities = (
                F.count_if(F.col("feature") == name).alias(name)
                for name in categorical_inputs(keys)
            )
            stats_df = stats_df.join(
                codes_df.groupBy(*keys).agg(F.struct(*cardinalities).alias("arity")),
                list(keys),
            )
            return stats_df.withColumn("model_id", F.md5(F.to_json(F.struct(*keys))))

        profiles_df = broadcast_if_small(
            VersionedFolder(work_dir / "profiles").resume(build_profiles)
        )

        def write_matrix(path: str) -> None:
            max_cardinality = F.greatest(
                *(F.col("arity")[name] for name in categorical_inputs(keys))
            )
            mllib_series_df = weeks.series.join(
                profiles_df.filter(max_cardinality <= MAX_MLLIB_CATEGORIES),
                list(keys),
                "left_semi",
            )
            encoded_df = encode_categoricals(
                weeks.for_series(mllib_series_df), codes_df, keys
            )
            encoded_df = encoded_df.join(
                profiles_df.select(*keys, "model_id", "scaler"), list(keys)
            )
            feature_cols = [
                *standardized_names(features.numeric),
                *encoded_column_names(categorical_inputs(keys)),
            ]
            matrix_df = standardize(encoded_df, features.numeric).select(
                "model_id", QUANTITY, *feature_cols
            )
            matrix_df.write.partitionBy("model_id").parquet(path)

        matrix_dir = VersionedFolder(work_dir / "matrix")
        return cls(
            work_dir,
            features,
            keys,
            profiles_df,
            codes_df,
            matrix_dir.current() or matrix_dir.write(write_matrix),
            weeks,
        )

    def fit(self, boosting: BoostingSettings) -> ModelBundle:
        """Fit every model that has not been fitted with these settings yet."""
        return fit_concurrently([(self, boosting)])[0]

    def vectors(self, profile: Row) -> DataFrame:
        """Return one model's MLlib feature vectors and target, with categorical features marked as nominal.

        MLlib samples rows by position to choose split thresholds, so rows are sorted into a deterministic order.
        """
        numeric_cols = standardized_names(self.features.numeric)
        categorical_features = categorical_inputs(self.keys)
        code_cols = encoded_column_names(categorical_features)
        arities = [0] * len(numeric_cols) + [
            profile.arity[name] for name in categorical_features
        ]
        # MLlib requires cardinality <= row count. Only a single-row model can exceed that, and it has nothing to split.
        nominal_arities = {
            index: arity
            for index, arity in enumerate(arities)
            if 0 < arity <= profile.train_rows
        }
        attributes = {
            "numeric": [
                {"idx": index}
                for index in range(len(arities))
                if index not in nominal_arities
            ],
            "nominal": [
                {"idx": index, "num_vals": arity}
                for index, arity in nominal_arities.items()
            ],
        }
        df = self._rows(profile)
        num_partitions = math.ceil(profile.train_rows / ROWS_PER_TASK)
        sort_cols = ["code_item_code", "z_week_number", *code_cols]
        df = (
            df.repartition(num_partitions, *code_cols)
            if num_partitions > 1
            else df.coalesce(1)
        ).sortWithinPartitions(sort_cols)
        vector = array_to_vector(
            F.expr(f"array({', '.join([*numeric_cols, *code_cols])})")
        )
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(arities)}}
        return df.select(vector.alias("features", metadata=metadata), QUANTITY)

    def _rows(self, profile: Row) -> DataFrame:
        numeric_fields = (
            f"{name} double"
            for name in [QUANTITY, *standardized_names(self.features.numeric)]
        )
        code_fields = (
            f"{name} long"
            for name in encoded_column_names(categorical_inputs(self.keys))
        )
        reader = self.work.spark.read.schema(", ".join([*numeric_fields, *code_fields]))
        return reader.parquet((self.matrix / f"model_id={profile.model_id}").path)

    def _saved(self, profile: Row, boosting: BoostingSettings) -> VersionedFolder:
        settings_key = "-".join(
            f"{name}_{value}" for name, value in vars(boosting).items()
        )
        return VersionedFolder(self.work / "fits" / settings_key / profile.model_id)

    def _announce(self, profile: Row, boosting: BoostingSettings) -> None:
        model_name = "/".join(str(profile[key]) for key in self.keys)
        logger.info(
            "fitting %d trees on the %d rows of %s",
            boosting.trees,
            profile.train_rows,
            model_name,
        )

    def _fit_narrow(self, profile: Row, boosting: BoostingSettings) -> None:
        self._announce(profile, boosting)
        self._saved(profile, boosting).write(
            estimator(boosting, max(profile.arity)).fit(self.vectors(profile)).save
        )

    def _grow_wide(
        self, jobs: Sequence[tuple[Row, BoostingSettings]]
    ) -> list[list[Tree]]:
        for job in jobs:
            self._announce(*job)
        profiles_df = self.profiles.filter(
            F.col("model_id").isin([profile.model_id for profile, _ in jobs])
        )
        scaler_rows = profiles_df.select("model_id", F.inline("scaler")).collect()
        scalers = {
            (row.model_id, row.feature): (row.mean, row.scale) for row in scaler_rows
        }
        series_df = self.weeks.series.join(
            profiles_df.select(*self.keys, "model_id"), list(self.keys)
        )
        encoded_df = encode_categoricals(
            self.weeks.for_series(series_df), self.categories, self.keys
        )
        numeric_features = self.features.numeric
        code_cols = encoded_column_names(categorical_inputs(self.keys))
        return grow_ensembles(
            encoded_df,
            numeric_features,
            code_cols,
            scalers,
            [(profile.model_id, boosting) for profile, boosting in jobs],
        )

    def _save_wide(
        self, profile: Row, boosting: BoostingSettings, trees: list[Tree]
    ) -> None:
        arities = [0] * len(self.features.numeric) + [
            profile.arity[name] for name in categorical_inputs(self.keys)
        ]
        self._saved(profile, boosting).write(
            lambda path: save_ensemble(trees, arities, Folder(self.work.spark, path))
        )

    def _bundle(
        self, model_dirs: list[Folder], boosting: BoostingSettings
    ) -> ModelBundle:
        feature_names = [*self.features.numeric, *categorical_inputs(self.keys)]
        codes_df = self.categories.join(
            self.profiles.select(*self.keys, "model_id"), list(self.keys)
        )
        settings = F.struct(
            *(F.lit(value).alias(name) for name, value in vars(boosting).items())
        )
        metadata_cols = {
            "trained_at": F.localtimestamp(),
            "base_score": F.col("target_mean"),
            "boosting": settings,
        }
        trees_df = read_ensembles(
            model_dirs, self.profiles, codes_df, feature_names, boosting
        )
        models_df = trees_df.join(self.profiles, "model_id").withColumns(metadata_cols)
        leading_cols = [
            *self.keys,
            "trained_at",
            "anchor_ts",
            "base_score",
            "scaler",
            "trees",
        ]
        remaining_cols = [
            name
            for name in models_df.columns
            if name not in (*leading_cols, "model_id")
        ]
        return ModelBundle(
            materialize(models_df.select(*leading_cols, *remaining_cols)),
            self.features,
            self.keys,
            self.categories,
        )


def fit_concurrently(
    requests: Sequence[tuple[TrainingSet, BoostingSettings]],
) -> list[ModelBundle]:
    """Return a bundle per (training set, settings) pair, fitting only models that are not yet saved, largest first.

    MLlib fits share one thread pool. Each training set's high-cardinality models are trained in batches, with all
    requested settings for a model fitted together.
    """
    spark = requests[0][0].work.spark
    enable_checkpoints(spark)
    concurrency = int(spark.conf.get(CONCURRENT_FITS_SETTING, str(CONCURRENT_FITS)))
    profiles = {
        training_set: training_set.profiles.drop("scaler", "anchor_ts").collect()
        for training_set in dict(requests)
    }
    jobs = [
        (profile, training_set, boosting)
        for training_set, boosting in dict.fromkeys(requests)
        for profile in profiles[training_set]
    ]
    futures = []
    high_cardinality_jobs = {training_set: {} for training_set in profiles}
    with ThreadPoolExecutor(concurrency) as pool:
        for profile, training_set, boosting in sorted(
            jobs, key=lambda job: -job[0].train_rows
        ):
            if training_set._saved(profile, boosting).current():
                continue
            if max(profile.arity) > MAX_MLLIB_CATEGORIES:
                high_cardinality_jobs[training_set].setdefault(
                    profile.model_id, []
                ).append((profile, boosting))
            else:
                futures.append(
                    pool.submit(
                        inheritable_thread_target(spark)(training_set._fit_narrow),
                        profile,
                        boosting,
                    )
                )
        for training_set, jobs_by_model in high_cardinality_jobs.items():
            for start in range(0, len(jobs_by_model), concurrency):
                batch = [
                    job
                    for model_jobs in list(jobs_by_model.values())[
                        start : start + concurrency
                    ]
                    for job in model_jobs
                ]
                for job, trees in zip(batch, training_set._grow_wide(batch)):
                    futures.append(
                        pool.submit(
                            inheritable_thread_target(spark)(training_set._save_wide),
                            *job,
                            trees,
                        )
                    )
    for future in futures:
        future.result()
    return [
        training_set._bundle(
            [
                training_set._saved(profile, boosting).current()
                for profile in profiles[training_set]
            ],
            boosting,
        )
        for training_set, boosting in requests
    ]


def train_models(
    histories: DataFrame,
    work_dir: Folder,
    features: FeatureSettings = STANDARD_FEATURES,
    boosting: BoostingSettings = BoostingSettings(),
    keys: tuple[str, ...] = PER_PLANT_KEYS,
    horizon: int = HORIZON,
    train_window: int | None = None,
) -> ModelBundle:
    """Fit a scaler and a model on the observed weeks of each distinct value of `keys` (each plant by default).

    `work_dir` is specific to these histories: reuse it only to resume a run. Each configuration gets its own subfolder.
    """
    config_hash = hashlib.sha256(
        repr((features, keys, horizon, train_window)).encode()
    ).hexdigest()[:12]
    weeks = training_weeks(histories, features, horizon, train_window)
    return TrainingSet.build(weeks, work_dir / config_hash, keys).fit(boosting)


def training_report(weeks: FeatureWeeks, bundle: ModelBundle) -> DataFrame:
    """Return training data statistics and in-sample error metrics for each saved model."""
    metrics_df = (
        score(weeks, bundle, labels=())
        .groupBy(*bundle.keys)
        .agg(*error_metrics("prediction", QUANTITY))
    )
    return bundle.table.join(metrics_df, list(bundle.keys)).select(
        *bundle.keys,
        F.expr("train_rows div (last_train_week - first_train_week + 1)").alias(
            "series"
        ),
        "train_rows",
        F.col("first_train_week").alias("first_week"),
        F.col("last_train_week").alias("last_week"),
        "target_mean",
        "target_std",
        F.size("trees").alias("trees"),
        F.col("rmse").alias("train_rmse"),
        F.col("mae").alias("train_mae"),
    )
