"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from plantcast.llm import bk_trees, jobs
from plantcast.llm.components import connected_components
from plantcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    settings,
    table,
)
from tests.llm.samples import make_documents, sample_rows, words


def reference_fingerprint(text):
    tokens = words((text or "").encode().lower().decode())
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(values, radius):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, pairs_within_hamming_distance(set(fingerprints), 3)
    )
    component_doc_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        ]
        for fingerprint in fingerprints
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(member_ids, default=None),
        }
        for (doc_id, _), fingerprint, member_ids in zip(
            rows, fingerprints, component_doc_ids
        )
    ]


def clustered_fingerprints(count):
    rng, fingerprints = Random(0), {0, -1, -(2**63)}
    while len(fingerprints) < count:
        fingerprint = (
            rng.choice(sorted(fingerprints))
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            fingerprint ^= 1 << bit
        fingerprints.add((fingerprint + 2**63) % 2**64 - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(500)
    nodes = pa.array([fingerprints[:400], fingerprints[400:401], fingerprints[401:]])
    probes = pa.array([fingerprints, [], fingerprints[:50]])
    matches = np.concatenate(
        list(bk_trees.search_trees(nodes, bk_trees.grow_trees(nodes), probes, radius)),
        axis=1,
    )
    pairs = sorted(
        ((fingerprints + fingerprints)[probe], fingerprints[node])
        for probe, node in matches.T.tolist()
    )
    reference_pairs = pairs_within_hamming_distance(fingerprints, radius)
    assert pairs == [
        (a, b)
        for a, b in reference_pairs
        if b < fingerprints[400] or (a < fingerprints[50] and b > fingerprints[400])
    ]


@pytest.mark.parametrize("max_tree_nodes, broadcast", [(8192, True), (16, False)])
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_tree_nodes, broadcast
):
    fingerprints = clustered_fingerprints(900)
    fingerprints_df = table(spark, list(zip(fingerprints)), "fingerprint long")
    if not broadcast:
        monkeypatch.setattr(bk_trees, "broadcast_if_small", lambda df: df)
        monkeypatch.setattr(bk_trees, "PROBES_PER_BLOCK", 10)
        shard_sizes = [
            row["count"]
            for row in collect_rows(
                bk_trees._assign_shards(fingerprints_df, 3, max_tree_nodes)
                .groupBy("shard")
                .count()
            )
        ]
        assert max(shard_sizes) <= max_tree_nodes and sum(shard_sizes) > 4 * len(
            fingerprints
        )
    with settings(spark, LARGE_DATA_CONF):
        edges = bk_trees.find_near_duplicate_edges(
            fingerprints_df, 3, max_tree_nodes
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 3)
    )


def test_connected_components_of_chains_and_stars_spanning_multiple_tasks(spark):
    rng = Random(0)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, -i) for i in range(2, 150)]
        + [(7, 7), (0, 1), (999, 999)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        table(spark, edges, "left long, right long"), links_per_task=80
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = set(
        reference_components({node for edge in edges for node in edge}, edges).values()
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_edges_that_fit_one_task_are_contracted_without_shuffle(spark):
    sc = spark.sparkContext
    edges_df = table(spark, [(1, 2), (2, 3), (2, 3), (8, 9)], "left long, right long")
    sc.setLocalProperty("spark.jobGroup.id", "few links")
    try:
        with settings(spark, LARGE_DATA_CONF):
            components = dict(connected_components(edges_df).collect())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(components) == 5
        and components[1]
        == components[2]
        == components[3]
        != components[8]
        == components[9]
    )
    # Expected Spark jobs: materialize the edges, count them (two jobs), contract them and collect the result.
    assert len(sc.statusTracker().getJobIdsForGroup("few links")) <= 5


def test_groups_match_reference_for_sample_and_edge_case_documents(docs, corpus):
    actual = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"}
        for row in collect_rows(near_duplicate_groups(docs))
    ]
    assert_same_rows(actual, reference_groups(corpus))


def test_deduplication_keeps_exactly_one_row_per_group(docs, corpus):
    deduplicated_df = drop_near_duplicates(docs)
    expected = reference_groups(corpus)
    assert deduplicated_df.columns == docs.columns
    component_ids = {
        int(row["fingerprint"], 16): row["component_id"] for row in expected
    }
    components = reference_components(
        component_ids, pairs_within_hamming_distance(component_ids, 3)
    )
    actual = [
        (components[reference_fingerprint(row["text"])], row["doc_id"])
        for row in collect_rows(deduplicated_df)
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        (components[fingerprint], min_doc_id)
        for fingerprint, min_doc_id in component_ids.items()
    }


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_job_writes_fingerprints_in_hexadecimal(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in sample_rows(corpus_dir, "documents")
    ]
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir), reference_groups(rows))
