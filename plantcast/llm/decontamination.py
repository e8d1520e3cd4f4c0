"""Detect benchmark contamination in training documents using word-level approximate matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match contains at least
one segment unchanged. Segments are looked up at every word position in the corpus, and the text around each hit is
verified with the bit-parallel edit distance of Myers (1999). Words are lowercased alphanumeric sequences, so
punctuation does not affect the edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plantcast.llm.arrays import Words, expand_group_indices
from plantcast.llm.corpus import document_key, map_texts, exclude_documents
from plantcast.storage.scratch import materialize_lookup_table, materialize

MAX_EDIT_PERCENT = 20
# Target bytes of benchmark text sent to the tasks at once. Larger benchmarks require one corpus scan per block.
BENCHMARK_BLOCK_BYTES = 16 << 20

_ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))
_MATCH_TYPE = pa.struct(
    [("item", pa.int32()), ("distance", pa.int32()), ("end_word", pa.int32())]
)
_FILTER_BITS = 22
_HIT_BATCH_SIZE = 1 << 19


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_EDIT_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the benchmark `matches` for each row of `docs`.

    An item (`item_id`, `text`) matches if inserting, deleting or substituting at most `error_percent` of its words
    yields a contiguous word sequence in the document. Each match has the `item_id`, the minimum edit `distance`, and
    the `end_word` of the first sequence at that distance. Null texts and texts without words never match, and
    duplicate items are counted once.
    """
    matches = _find_matches(docs, benchmark, error_percent, block_bytes).groupBy(
        "document"
    )
    matches = materialize_lookup_table(
        matches.agg(
            F.sort_array(
                F.collect_set(F.struct("item_id", "distance", "end_word"))
            ).alias("found")
        )
    )
    return (
        docs.select(document_key(docs).alias("document"))
        .join(matches, "document", "left")
        .select(
            "document.doc_id",
            F.col("found").isNotNull().alias("contaminated"),
            F.coalesce("found", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = MAX_EDIT_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag and return the rest unchanged."""
    return exclude_documents(
        docs, _find_matches(docs, benchmark, error_percent, block_bytes)
    )


def find_best_substring_match(
    pattern: Sequence[bytes], text: Sequence[bytes]
) -> tuple[int, int]:
    """Return the minimum edit distance from a non-empty pattern to any substring, and the first best match's end."""
    word_masks: dict[bytes, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # One column of the edit distance matrix, encoded as bit vectors of positive and negative vertical deltas.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class BenchmarkSegmentIndex:
    """A sorted index of segment hashes for one block of benchmark items, with a bitmap prefilter."""

    def __init__(self, items: pa.Array, error_percent: int):
        self._words = words = _normalize_words(items)
        self._lengths = words.counts
        self._budgets = self._lengths * error_percent // 100
        item, segment = expand_group_indices(
            np.where(self._lengths > 0, self._budgets + 1, 0)
        )
        offsets, stops = (
            (segment + step) * self._lengths[item] // (self._budgets[item] + 1)
            for step in (0, 1)
        )
        sizes = stops - offsets
        hashes = np.zeros(len(item), np.uint64)
        self._sizes = np.unique(sizes).tolist()
        for size in self._sizes:
            hashes[sizes == size] = words.gram_hashes(size)[
                (words.bounds[item] + offsets)[sizes == size]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item[order]
        self._offsets = offsets[order]
        self._filter = np.zeros(1 << _FILTER_BITS, np.bool_)
        self._filter[hashes >> 64 - _FILTER_BITS] = True

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the items that match within their maximum edit distance."""
        words = _normalize_words(texts)
        best_matches: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
        for doc, item, start, stop in self._regions(words):
            pattern = self._words.spelled(*self._words.bounds[item : item + 2])
            distance, end = find_best_substring_match(
                pattern, words.spelled(start, stop)
            )
            if distance <= self._budgets[item]:
                match = distance, start + end - int(words.bounds[doc])
                best_matches[doc][item] = min(match, best_matches[doc].get(item, match))
        matches = [
            [(item, *match) for item, match in best_matches[doc].items()]
            for doc in range(len(texts))
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _regions(self, words: Words) -> Iterator[list[int]]:
        """Yield [document index, item index, start, stop] for each candidate word range around the segment hits."""
        for segments, positions in self._hits(words):
            item = self._items[segments]
            doc = np.searchsorted(words.bounds, positions, "right") - 1
            aligned_start = positions - self._offsets[segments]
            max_edits = self._budgets[item]
            start = np.maximum(aligned_start - max_edits, words.bounds[doc])
            stop = np.minimum(
                aligned_start + self._lengths[item] + max_edits, words.bounds[doc + 1]
            )
            doc, item, start, stop = np.stack([doc, item, start, stop])[
                :, np.lexsort((aligned_start, doc, item))
            ]
            # Merge overlapping ranges so that a document with many hits is still scanned about once per item.
            is_boundary = (
                (doc[1:] != doc[:-1])
                | (item[1:] != item[:-1])
                | (start[1:] > stop[:-1])
            )
            is_first = np.append(True, is_boundary)
            is_last = np.append(is_boundary, True)
            yield from np.stack(
                [doc[is_first], item[is_first], start[is_first], stop[is_last]], axis=1
            ).tolist()

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for size in self._sizes:
            ngram_hashes = words.gram_hashes(size)
            positions = np.flatnonzero(
                self._filter[(ngram_hashes >> 64 - _FILTER_BITS).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self._hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(high - low) // _HIT_BATCH_SIZE)) + 1
            )
            for batch in np.split(np.arange(len(positions)), split_points):
                hit_indices, offsets = expand_group_indices(high[batch] - low[batch])
                if len(hit_indices):
                    yield low[batch][hit_indices] + offsets, positions[batch][
                        hit_indices
                    ]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, block_bytes: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie from 0 to 99")
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    id_type = items.schema["item_id"].dataType
    match_dfs = [
        _search_corpus(docs, block, id_type, error_percent)
        for block in _iter_item_blocks(items, block_bytes)
    ]
    return reduce(DataFrame.union, match_dfs)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text.encode()) + 64
    yield block


def _search_corpus(
    docs: DataFrame, items: list[Row], id_type: DataType, error_percent: int
) -> DataFrame:
    index = BenchmarkSegmentIndex(
        pa.array([item.text for item in items], pa.string()), error_percent
    )
    ids = pa.array([item.item_id for item in items], to_arrow_type(id_type))

    def search(texts: pa.Array) -> pa.Array:
        item, distance, end_word = (results := index.search(texts)).values.flatten()
        structs = pa.StructArray.from_arrays(
            [ids.take(item), distance, end_word], ["item_id", "distance", "end_word"]
        )
        return pa.ListArray.from_arrays(results.offsets, structs)

    matches = map_texts(
        search,
        "text",
        f"array<struct<item_id: {id_type.simpleString()}, distance: int, end_word: int>>",
    )
    return materialize(
        docs.select(document_key(docs).alias("document"), F.inline(matches))
    )


def _normalize_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return Words.of(pc.utf8_lower(cleaned), _ALPHANUMERIC)
