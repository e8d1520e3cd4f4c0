"""Link 64-bit fingerprints within a Hamming radius using one BK-tree per shard (Burkhard and Keller, 1973).

A single BK-tree over all fingerprints would visit a large fraction of them on every search. Instead, the bits are split
round-robin into radius + 1 blocks, and each shard contains the fingerprints that match on one block. Any two within the
radius match on at least one block, so they share a shard. Oversized shards are split the same way, using only the bits
that vary within the shard.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.arrays import to_list_array, unpack_list_array, expand_group_indices
from plantcast.llm.components import merge_components
from plantcast.storage.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
)

MAX_TREE_NODES = 8192
PROBES_PER_BLOCK = 1024

# A tree edge is encoded as parent index * _NUM_DISTANCES + the child's distance from the parent. 0 marks a root.
_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 17


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as the graph of all pairs within `radius`.

    Expects a materialized table of distinct fingerprints. Dense clusters produce one edge per member rather than per
    pair. Trees are joined to the probe blocks on `shard`, using a broadcast join if their materialized size allows.
    """
    if not 0 <= radius < max_tree_nodes.bit_length():
        raise ValueError(
            "radius must not be negative, and max_tree_nodes must be at least 2 ** radius"
        )
    shards = _assign_shards(fingerprints, radius, max_tree_nodes).groupBy("shard")
    nodes = shards.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("nodes")
    ).filter(F.size("nodes") > 1)
    trees_df = materialize(
        nodes.withColumn("edges", F.arrow_udf(grow_trees, "array<int>")("nodes"))
    )

    block_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(PROBES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice("nodes", start, PROBES_PER_BLOCK)
    )
    probes_df = trees_df.select("shard", F.explode(blocks).alias("probes"))
    joined_df = probes_df.join(broadcast_if_small(trees_df), "shard")
    return joined_df.mapInArrow(
        partial(_find_edges_in_batches, radius=radius), "left long, right long"
    )


def grow_trees(nodes: pa.Array) -> pa.Array:
    """Build a BK-tree for each fingerprint list and return each node's encoded parent edge.

    Fingerprints are inserted in list order. All trees are built together, one level at a time.
    """
    offsets, values = unpack_list_array(nodes)
    tree_idx, positions = expand_group_indices(np.diff(offsets))
    edges = np.zeros(len(values), np.int32)
    pending = np.flatnonzero(positions)
    parents = offsets[tree_idx[pending]]
    while len(pending):
        distances = _hamming_distance(values[pending], values[parents])
        _, first_idx, inverse = np.unique(
            parents * _NUM_DISTANCES + distances, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = (
            positions[parents[first_idx]] * _NUM_DISTANCES + distances[first_idx]
        )
        children = pending[first_idx][inverse]
        pending, parents = pending[children != pending], children[children != pending]
    return to_list_array(offsets, edges)


def search_trees(
    nodes: pa.Array, edges: pa.Array, probes: pa.Array, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (probe, node) matches within `radius`, as indices into the flattened lists.

    Each row is an independent search. For a node at distance d, the triangle inequality limits traversal to edges with
    distances from d - radius to d + radius.
    """
    (node_offsets, node_values), (probe_offsets, probe_values) = unpack_list_array(
        nodes
    ), unpack_list_array(probes)
    edge_keys = (
        np.repeat(node_offsets[:-1], np.diff(node_offsets)) * _NUM_DISTANCES
        + unpack_list_array(edges)[1]
    )
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    stack = [
        (
            np.arange(len(probe_values)),
            np.repeat(node_offsets[:-1], np.diff(probe_offsets)),
        )
    ]
    while stack:
        probe_idx, node_idx = stack.pop()
        if len(probe_idx) > _VISIT_BATCH_SIZE:
            stack += zip(np.array_split(probe_idx, 2), np.array_split(node_idx, 2))
        elif len(probe_idx):
            distances = _hamming_distance(
                probe_values[probe_idx], node_values[node_idx]
            )
            yield probe_idx[distances <= radius], node_idx[distances <= radius]
            low = edge_keys.searchsorted(
                node_idx * _NUM_DISTANCES + np.maximum(distances - radius, 1)
            )
            high = edge_keys.searchsorted(
                node_idx * _NUM_DISTANCES + np.minimum(distances + radius, 64), "right"
            )
            visit_idx, child_positions = expand_group_indices(high - low)
            stack.append(
                (probe_idx[visit_idx], children[low[visit_idx] + child_positions])
            )


def _assign_shards(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int
) -> DataFrame:
    """Return (`shard`, `fingerprint`) rows, splitting shards until none exceeds `max_tree_nodes`."""
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, radius + 1))
            for block in range(radius + 1)
        ],
        np.uint64,
    )
    root_blocks = F.lit(masks.view(np.int64).tolist()).cast("array<long>")
    pending_df = fingerprints.select(
        F.lit(0).cast("long").alias("shard"), "fingerprint", root_blocks.alias("blocks")
    )
    assigned_dfs = []
    while True:
        shard_key = F.xxhash64(
            "shard", "block", F.col("fingerprint").bitwiseAND(F.col("block"))
        )
        sharded_df = pending_df.withColumn("block", F.explode("blocks")).select(
            shard_key.alias("shard"), "fingerprint"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats_df = sharded_df.groupBy("shard").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        blocks = _split_bit_mask(F.col("varying"), radius + 1).alias("blocks")
        oversized_df = materialize_lookup_table(
            stats_df.filter(F.col("size") > max_tree_nodes).select("shard", blocks)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, sharded_df)
        assigned_dfs.append(sharded_df.join(oversized_df, "shard", "left_anti"))
        pending_df = materialize(sharded_df.join(oversized_df, "shard"))


def _split_bit_mask(bit_mask: Column, n_masks: int) -> Column:
    """Distribute the set bits of `bit_mask` round-robin across `n_masks` masks."""
    single_bit_masks = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), position) for position in range(64))
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit_mask.bitwiseAND(bit) != 0)

    def build_mask(mask_idx: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_idx)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes, nodes = (
            unpack_list_array(batch[name])[1] for name in ("probes", "nodes")
        )
        values, vertex_ids = np.unique(
            np.concatenate([probes, nodes]), return_inverse=True
        )
        labels = np.arange(len(values))
        for probe_idx, node_idx in search_trees(
            batch["nodes"], batch["edges"], batch["probes"], radius
        ):
            labels = merge_components(
                labels, vertex_ids[probe_idx], vertex_ids[len(probes) + node_idx]
            )
        is_non_root = labels != np.arange(len(values))
        yield pa.record_batch(
            {"left": values[labels[is_non_root]], "right": values[is_non_root]}
        )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
