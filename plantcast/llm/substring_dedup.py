"""Exact substring deduplication: remove long repeated word sequences from a corpus, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the corpus is sharded by content instead. The
*anchor* of a window is its minimizer (the minimum hash of its word n-grams), and a *passage* is a run of consecutive
windows that share an anchor. Identical windows have the same anchor, so a passage can only match within its anchor's
shard, and cannot match if the anchor is unique. Hashes are used only for routing; the index compares the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    mix64,
    expand_group_indices,
)
from plantcast.llm.corpus import (
    SPACE,
    WORD,
    document_key,
    let,
    map_texts,
    null_to_empty,
    split_words,
)
from plantcast.llm.fm_index import FMIndex, find_maximal_matches
from plantcast.operators.skew import MAX_SALT_BUCKETS, PIECE_RECORDS, join_groups
from plantcast.storage.scratch import materialize

WINDOW = 35
SHARD_WORDS = 400_000
# One in N passages is sampled by content hash, and all windows with its anchor are routed individually. A hot anchor in
# thousands of distinct passages, such as a very common line, is therefore almost certain to be spread across shards.
SKEW_SAMPLE_ONE_IN = 1024

_PASSAGES_TYPE = "array<struct<anchor: long, first: int, windows: int, occurrences: tinyint, spread: boolean>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    shard_words: int = SHARD_WORDS,
    spread_one_in: int = SKEW_SAMPLE_ONE_IN,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs at another position in any document.

    All occurrences are removed, including the first, and duplicate rows of a document count as separate occurrences.
    Returns one row per input row: `doc_id`, the remaining `text`, the `removed` word index ranges (zero-based, end
    exclusive) and `n_removed`. Remaining words keep their trailing whitespace; null text becomes an empty string.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(
        document_key(docs).alias("document"), null_to_empty("text").alias("text")
    )
    spans = _with_passages(
        texts, _find_candidate_passages(texts, window, spread_one_in)
    )
    # Make the digest non-nullable so the join below does not add a null filter that would compute it twice.
    spans = spans.withColumn(
        "digest",
        F.coalesce(F.substring(F.unhex(F.sha2("passage", 256)), 1, 16), F.lit(b"")),
    )

    # Duplicate passages are counted with map-side aggregation, and only one copy is indexed.
    first_span = F.min(F.struct("document", "anchor", "first", "words")).alias("place")
    duplicate_aggs = (F.count("*") > 1).alias("doubled"), F.collect_set("salt").alias(
        "salts"
    )
    distinct_spans = spans.groupBy("digest").agg(first_span, *duplicate_aggs)
    shards = _with_passages(
        texts, distinct_spans.select("place.*", "digest", "doubled", "salts")
    )
    shards = shards.select(
        F.coalesce("anchor", F.xxhash64("digest")).alias("route"),
        "digest",
        "doubled",
        "salts",
        "words",
        "passage",
    )
    search = partial(_search_shards, window=window, shard_words=shard_words)
    matches = (
        shards.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search, "digest binary, salts array<int>, start int, end int")
    )
    # Replicate each match for every salt of its passage, so the join need not send all duplicates to one task.
    matches = matches.select("digest", F.explode("salts").alias("salt"), "start", "end")

    doc_range = F.struct(
        *((F.col("first") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    doc_matches = (
        spans.join(matches, ["digest", "salt"])
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(doc_range)).alias("found"))
    )
    joined = texts.join(doc_matches.hint("shuffle_hash"), "document", "left")
    joined = joined.select(
        "document.doc_id",
        "text",
        let(F.coalesce("found", F.array()), _merge_ranges).alias("removed"),
    )
    removed = F.col("removed")
    n_removed = F.aggregate(
        removed,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    remaining = F.when(
        F.size(removed) > 0, _remove_word_ranges(F.col("text"), removed)
    ).otherwise(F.col("text"))
    return joined.select(
        "doc_id", remaining.alias("text"), "removed", n_removed.alias("n_removed")
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, spread_one_in: int
) -> DataFrame:
    """Return the spans of passages whose anchor occurs more than once.

    Passages of an anchor flagged as `spread` are exploded into single windows with a null anchor. `salt` distributes
    the passages of a hot anchor across buckets, and is 0 for all other anchors.
    """
    split = map_texts(
        partial(_split_passages, window=window, spread_one_in=spread_one_in),
        "text",
        _PASSAGES_TYPE,
    )
    passages = materialize(texts.select("document", split.alias("passages"))).select(
        "document", F.inline("passages")
    )
    anchors = passages.groupBy("anchor").agg(
        F.sum("occurrences").alias("records"), F.bool_or("spread").alias("spread")
    )
    salt_buckets = F.least(
        F.ceil(F.col("records") / PIECE_RECORDS), F.lit(MAX_SALT_BUCKETS)
    )
    repeated_anchors = anchors.filter(F.col("records") > 1).withColumn(
        "pieces", salt_buckets
    )
    candidates = join_groups(
        passages.drop("spread"), repeated_anchors, ["anchor"], F.col("document")
    )

    is_spread = F.col("spread")
    first = F.col("first")
    n_windows = F.col("windows")
    return candidates.select(
        "document",
        F.when(~is_spread, F.col("anchor")).alias("anchor"),
        F.explode(
            F.sequence(first, F.when(is_spread, first + n_windows - 1).otherwise(first))
        ).alias("first"),
        F.when(is_spread, window).otherwise(n_windows + window - 1).alias("words"),
        F.pmod(F.xxhash64("document"), F.col("pieces")).cast("int").alias("salt"),
    )


def _with_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `passage` text for each span. All joins with `texts` use the same join key, so its shuffle is reused."""
    fields = [name for name in spans.columns if name != "document"]
    spans_by_doc = spans.groupBy("document").agg(
        F.collect_set(F.struct(*fields)).alias("places")
    )

    def extract_passages(words: Column) -> Column:
        return F.transform(
            "places",
            lambda s: s.withField(
                "passage", F.array_join(F.slice(words, s.first + 1, s.words), " ")
            ),
        )

    return texts.join(spans_by_doc.hint("shuffle_hash"), "document").select(
        "document", F.inline(let(split_words("text"), extract_passages))
    )


def _split_passages(texts: pa.Array, window: int, spread_one_in: int) -> pa.Array:
    words = Words.of(texts)
    ngram_size = max(window // 3, min(window, 5))
    ngrams_per_window = window - ngram_size + 1
    hashes = words.gram_hashes(ngram_size)
    min_hashes, min_indices = _sliding_minimum(hashes, ngrams_per_window)

    text_ids, offsets = expand_group_indices(np.maximum(words.counts - window + 1, 0))
    window_starts = words.bounds[text_ids] + offsets
    anchors = min_hashes[window_starts]
    window_ids = np.arange(len(window_starts))
    run_start = np.maximum.accumulate(
        np.where((offsets == 0) | (anchors != np.roll(anchors, 1)), window_ids, 0)
    )
    # Periodic text has the same anchor throughout, so long runs are also split.
    passage_starts = np.flatnonzero((window_ids - run_start) % ngrams_per_window == 0)
    n_windows = np.diff(passage_starts, append=len(window_starts))
    first = window_starts[passage_starts]
    last = window_starts[passage_starts] + n_windows - 1
    sums = np.cumsum(hashes)
    fields = {
        "anchor": anchors[passage_starts].view(np.int64),
        "first": offsets[passage_starts].astype(np.int32),
        "windows": n_windows.astype(np.int32),
        "occurrences": np.where(min_indices[first] == min_indices[last], 1, 2).astype(
            np.int8
        ),
        "spread": mix64(
            sums[last + ngrams_per_window - 1] - sums[first] + hashes[first]
        )
        % spread_one_in
        == 0,
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        np.searchsorted(text_ids[passage_starts], np.arange(len(texts) + 1)), passages
    )


def _sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of the `width` values starting at each position, and the index of its first occurrence."""
    minima = values.copy()
    indices = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        indices[:-step] += (minima[step:] < minima[:-step]) * (
            indices[step:] - indices[:-step]
        )
        minima[:-step] = np.minimum(minima[step:], minima[:-step])
        covered += step
    return minima, indices


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    for shard in _split_shards(batches, shard_words):
        symbols = (
            pc.split_pattern(shard["passage"], " ")
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )
        bounds = sizes_to_offsets(shard["words"].to_numpy())
        index = FMIndex(
            symbols, bounds, shard["doubled"].to_numpy(zero_copy_only=False)
        )
        # A passage always matches itself, so a duplicate requires at least two occurrences.
        passage, start, end = find_maximal_matches(
            index.matching_statistics(symbols, bounds, min_count=2), bounds, window
        )
        range_columns = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        yield pa.record_batch(
            {name: shard[name].take(passage) for name in ("digest", "salts")}
            | range_columns
        )


def _split_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards that end at the first `route` boundary after `shard_words` words, to bound task memory."""
    pending = None
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if pending else batch
        while (
            limit_index := np.searchsorted(
                np.cumsum(pending["words"].to_numpy()), shard_words
            )
        ) < len(pending):
            routes = pending["route"].to_numpy()
            if (stop := np.searchsorted(routes, routes[limit_index], "right")) == len(
                pending
            ):
                break
            yield pending[:stop]
            pending = pending[stop:]
    if pending:
        yield pending


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Ranges are never nested, so sorting by start also sorts them by end."""
    first_ranges = F.filter(
        ranges, lambda span, i: (i == 0) | (span["start"] > F.get(ranges, i - 1)["end"])
    )
    last_ranges = F.filter(
        ranges,
        lambda span, i: (i == F.size(ranges) - 1)
        | (span["end"] < F.get(ranges, i + 1)["start"]),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_word_ranges(text: Column, removed: Column) -> Column:
    def concat_remaining(words: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.size(words))
        return F.concat_ws(
            "",
            F.flatten(
                F.zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"{WORD}[{SPACE}]*"), 0), concat_remaining
    )
