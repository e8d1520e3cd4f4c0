"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-tree search."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.bk_trees import MAX_TREE_NODES, find_near_duplicate_edges
from plantcast.llm.components import connected_components
from plantcast.llm.corpus import document_key, map_texts, exclude_documents
from plantcast.operators.skew import join_groups
from plantcast.storage.scratch import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Only ASCII letters are lowercased.
    A text shorter than `shingle_words` forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected when their Hamming distance is at most `max_distance`. Null and blank texts are matched
    like any other text. Null ids sort last.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, max_tree_nodes)
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Keep exactly one unchanged row from each of the `near_duplicate_groups`, choosing one with the smallest id."""
    grouped = _with_representatives(docs, shingle_words, max_distance, max_tree_nodes)
    key_counts = grouped.groupBy(
        "document", (F.col("document") == F.col("leader")).alias("leads")
    ).count()
    duplicates = materialize(key_counts.filter(~F.col("leads") | (F.col("count") > 1)))
    unique_docs = exclude_documents(docs, duplicates)
    if (duplicated_representatives := duplicates.filter("leads")).isEmpty():
        return unique_docs
    # Exact duplicates share a document key, so all copies were removed above. Restore one row per representative.
    copies = docs.select(
        document_key(docs).alias("document"), F.struct("*").alias("row")
    )
    copies = copies.join(
        materialize_lookup_table(duplicated_representatives), "document", "left_semi"
    )
    return unique_docs.union(copies.dropDuplicates(["document"]).select("row.*"))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_tree_nodes: int
) -> DataFrame:
    """Return each row's `document` key, its `fingerprint`, and the key of its group's representative as `leader`."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed = materialize(
        docs.select(document_key(docs).alias("document"), fingerprint_col)
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("nameless"), "document")
    # Duplicates are combined map-side, so each fingerprint enters the search once, however many rows share it.
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("copies")
        )
    )

    components = broadcast_if_small(
        connected_components(
            find_near_duplicate_edges(distinct, max_distance, max_tree_nodes)
        )
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representative = F.min("claim")["document"].alias("leader")
    representatives = members.groupBy("component").agg(
        representative, F.count("*").alias("records")
    )
    assignments = join_groups(
        members, representatives, ["component"], F.col("fingerprint")
    )
    assignments = assignments.select(
        "fingerprint", "leader", F.col("copies").alias("records")
    )
    grouped = join_groups(
        hashed, assignments, ["fingerprint"], F.col("document"), "left"
    )
    return grouped.withColumn("leader", F.coalesce("leader", "document"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), np.bool_)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
