"""Distributed inference on Arrow batches, so that no task has to hold an entire plant in memory."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

import plantcast
from plantcast.models.bundle import MODEL_COLUMNS, ModelBundle
from plantcast.models.trees import Ensemble
from plantcast.storage.scratch import materialize_lookup_table, materialize

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(plantcast)

MAX_BROADCAST_BYTES = 64 << 20
# Target number of rows that a task buffers and scores at a time.
ROWS_PER_CALL = 200_000

_MODEL_SIZE_SQL = """
    aggregate(flatten(trees.nodes), 0L, (total, node) -> total + 64 + octet_length(concat_ws('....', node.categories)))
"""

ModelTask = Callable[[Ensemble, pa.Table], pa.Array]


def apply_models(
    rows: DataFrame,
    bundle: ModelBundle,
    model_fn: ModelTask,
    passthrough_cols: list[str],
    result: StructField,
) -> DataFrame:
    """Return `passthrough_cols` and the output of `model_fn(model, batch)` for every row that has a model.

    If the bundle's estimated size is small enough, it is broadcast and the rows are not shuffled. Otherwise each
    model's rows are split into shards of bounded size, and each shard is cogrouped with a replica of its model.
    """
    keys = list(bundle.keys)
    models = bundle.table.select(*keys, *MODEL_COLUMNS)
    schema = StructType([*(rows.schema[name] for name in passthrough_cols), result])

    def run(model: pa.Table, batch: pa.Table) -> pa.Table:
        return batch.select(passthrough_cols).append_column(
            result.name, model_fn(Ensemble(model), batch)
        )

    (size_bytes,) = models.agg(F.sum(F.expr(_MODEL_SIZE_SQL))).first()
    strategy = (
        _apply_with_broadcast
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else _apply_with_cogroup
    )
    return strategy(rows, models, keys, run, schema)


def _apply_with_broadcast(
    rows: DataFrame,
    models: DataFrame,
    keys: list[str],
    run: Callable,
    schema: StructType,
) -> DataFrame:
    broadcast_models = rows.sparkSession.sparkContext.broadcast(models.toArrow())

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_lookup = broadcast_models.value.select(keys).append_column(
            "model", pa.array(range(len(broadcast_models.value)), pa.int64())
        )
        for batch in _coalesce_batches(batches):
            assignments = batch.select(keys).append_column(
                "row", pa.array(range(len(batch)), pa.int64())
            )
            assignments = assignments.join(
                model_lookup, keys, join_type="inner", use_threads=False
            )
            groups = assignments.group_by("model", use_threads=False).aggregate(
                [("row", "list")]
            )
            for model_index, row_indices in zip(
                groups["model"].to_pylist(), groups["row_list"]
            ):
                yield from run(
                    broadcast_models.value.slice(model_index, 1),
                    batch.take(row_indices.values),
                ).to_batches()

    return rows.mapInArrow(run_partition, schema)


def _apply_with_cogroup(
    rows: DataFrame,
    models: DataFrame,
    keys: list[str],
    run: Callable,
    schema: StructType,
) -> DataFrame:
    rows = materialize(rows)
    shard_counts = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / ROWS_PER_CALL).alias("_shards")
    )
    shard_counts = materialize_lookup_table(
        shard_counts.join(models, keys, "left_semi")
    )
    shards = rows.join(shard_counts, keys).withColumn(
        "_shard", F.pmod(F.xxhash64(*rows.columns), "_shards")
    )
    replicas = models.join(shard_counts, keys).withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    replicas, shards = (
        df.drop("_shards").groupBy(*keys, "_shard") for df in (replicas, shards)
    )
    return replicas.cogroup(shards).applyInArrow(run, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Spark's small batches, since evaluating a tree node costs about the same for 10 rows as for 1,000."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_CALL:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
