"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.arrays import mix64
from plantcast.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in a (`left`, `right`) edge list with its connected `component`.

    In each iteration, every task contracts a bounded number of edges and assigns their nodes a root. If tasks assign
    a node different roots, edges between those roots feed the next iteration. Roots are chosen by a hash that is
    reseeded each iteration, so no node ordering makes a long chain converge slowly. Each iteration and the result
    are materialized to truncate the lineage.
    """
    label_history = []
    edges = materialize(edges.select("left", "right"))
    while (edge_count := edges.count()) > links_per_task:
        contract = partial(
            _contract_edges, draw=len(label_history), links_per_task=links_per_task
        )
        partitioned_edges = edges.repartitionByRange(
            math.ceil(edge_count / links_per_task), "left", "right"
        )
        roots = materialize(
            partitioned_edges.mapInArrow(contract, "node long, root long")
        )
        label_history.append(
            min_roots := materialize(
                roots.groupBy("node").agg(F.min("root").alias("component"))
            )
        )
        conflicts = roots.join(min_roots, "node").filter(
            F.col("root") != F.col("component")
        )
        edges = materialize(
            conflicts.select(
                F.col("component").alias("left"), F.col("root").alias("right")
            ).distinct()
        )

    # The remaining edges fit in a single task, so there can be no conflicting roots.
    contract = partial(
        _contract_edges, draw=len(label_history), links_per_task=links_per_task
    )
    labels = (
        edges.coalesce(1)
        .mapInArrow(contract, "node long, root long")
        .toDF("node", "component")
    )
    for previous_labels in reversed(label_history):
        joined = previous_labels.join(
            labels.toDF("component", "later"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return materialize(labels)


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return updated labels after adding edges, where `labels[i]` is the smallest node in node i's component."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _contract_edges(
    batches: Iterator[pa.RecordBatch], draw: int, links_per_task: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= links_per_task:
            yield _roots(pa.concat_batches(pending), draw)
            pending = []
    if pending:
        yield _roots(pa.concat_batches(pending), draw)


def _roots(edges: pa.RecordBatch, draw: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(draw))
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[
                merge_components(np.arange(len(nodes)), *inverse.reshape(2, -1))
            ],
        }
    )
