"""Document quality classifier that learns passage-level attention from document-level labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    unpack_list_array,
    mix64,
    expand_group_indices,
)
from plantcast.llm.attention import AttentionModel, fit_attention
from plantcast.llm.corpus import map_texts, null_to_empty
from plantcast.storage.scratch import materialize

PASSAGE_WORDS = 64
MAX_DOCUMENTS = 6000
MAX_PASSAGES = 60_000

# First byte value of each character class. Each ASCII punctuation mark has its own class; the rest are byte ranges.
_CLASS_STARTS = sorted(
    {
        0,
        10,
        11,
        *range(32, 49),
        *range(58, 66),
        *range(91, 98),
        *range(123, 129),
        0xC0,
        0xE0,
        0xF0,
    }
)
_BYTE_CLASSES = bytes(
    (np.searchsorted(_CLASS_STARTS, np.arange(256), "right") - 1).tolist()
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
_REPEAT_NGRAM_SIZES = (1, 2, 5)
NUM_FEATURES = (
    len(_CLASS_STARTS)
    + _WORD_LENGTH_BINS
    + _WORD_BUCKETS
    + len(_REPEAT_NGRAM_SIZES)
    + 2
)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> AttentionModel:
    """Train the classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Training runs on the driver, on whole documents sampled by id hash and capped by `max_documents` and
    `max_passages`. Null ids and other label values are ignored. For duplicate ids, labels are averaged and the first
    text in sort order is used. If no document is labelled, the model scores every document 0.5.
    """
    targets = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    targets = (
        targets.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .withColumn("lot", F.xxhash64("doc_id"))
    )
    sampled_targets = F.broadcast(targets.orderBy("lot").limit(max_documents))
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        sampled_targets, "doc_id"
    )
    texts = texts.groupBy("lot", "label").agg(F.min("text").alias("text"))
    features = materialize(
        texts.select(
            "lot",
            "label",
            map_texts(_flat_passage_features, "text", "array<float>").alias("passages"),
        )
    )

    remaining_capacity = max_passages * NUM_FEATURES
    excluded_hashes = []
    for id_hash, size in sorted(features.select("lot", F.size("passages")).collect()):
        if size <= remaining_capacity:
            remaining_capacity -= size
        else:
            excluded_hashes.append(id_hash)
    sample = (
        features.filter(~F.col("lot").isin(excluded_hashes)).toArrow().sort_by("lot")
    )
    offsets, values = unpack_list_array(sample["passages"].combine_chunks())
    return fit_attention(
        values.reshape(-1, NUM_FEATURES),
        offsets // NUM_FEATURES,
        sample["label"].to_numpy(),
    )


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add or overwrite the columns `score` (0 to 1) and `attention` (one weight per passage).

    Scoring uses the full text and no other column, so identical texts get the same score. A null or blank text is
    treated as one empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        scores, attention = model.predict(features, offsets)
        return pa.StructArray.from_arrays(
            [scores, to_list_array(offsets, attention.astype(np.float32))],
            ["score", "attention"],
        )

    scored = docs.withColumn(
        "score",
        map_texts(
            score_batch, "text", "struct<score: double, attention: array<float>>"
        ),
    )
    return scored.withColumns(
        {"score": F.col("score.score"), "attention": F.col("score.attention")}
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and each text's row offsets into it.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words. The features are histograms of character
    classes, word lengths and hashed words, the fractions of words and n-grams duplicated within the document, the
    fraction of consecutively repeated words, and the passage length.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_idx, word_pos = expand_group_indices(words.counts)
    passage_idx = (
        offsets[text_idx]
        + word_pos * passage_counts[text_idx] // words.counts[text_idx]
    )
    sizes = np.bincount(passage_idx, minlength=offsets[-1])

    byte_offsets = np.append(words.starts, 0)[sizes_to_offsets(sizes)]
    byte_offsets[offsets] = words.text_starts
    byte_classes = np.frombuffer(
        words.data.translate(_BYTE_CLASSES), np.uint8, byte_offsets[-1]
    )

    def compute_histograms(
        bin_ids: np.ndarray, n_bins: int, counts: np.ndarray
    ) -> np.ndarray:
        indices = np.repeat(np.arange(len(counts)) * n_bins, counts) + bin_ids
        return np.sqrt(
            np.bincount(indices, minlength=len(counts) * n_bins).reshape(-1, n_bins)
            / np.maximum(counts, 1)[:, None]
        )

    text_salt = mix64(text_idx.view(np.uint64))
    words_left = words.counts[text_idx] - word_pos
    masks = [
        _flag_duplicate_hashes(words.gram_hashes(n) ^ text_salt, words_left >= n)
        for n in _REPEAT_NGRAM_SIZES
    ]
    masks.append((words.hashes == np.roll(words.hashes, 1)) & (word_pos > 0))
    features = [
        compute_histograms(byte_classes, len(_CLASS_STARTS), np.diff(byte_offsets)),
        compute_histograms(
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
            sizes,
        ),
        compute_histograms(
            (words.hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, sizes
        ),
        *(
            np.bincount(passage_idx[mask], minlength=len(sizes)) / np.maximum(sizes, 1)
            for mask in masks
        ),
        np.log1p(sizes) / np.log1p(PASSAGE_WORDS),
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _flag_duplicate_hashes(hashes: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once among those selected by `valid_mask`.

    The low bits of each hash are replaced with its index, so a plain sort keeps hash and index together.
    """
    index_bits = np.uint64(len(hashes).bit_length())
    indices = np.flatnonzero(valid_mask)
    sorted_keys = np.sort(
        hashes[indices] >> index_bits << index_bits | indices.view(np.uint64)
    )
    pair_starts = np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
    )
    is_duplicate = np.zeros(len(hashes), np.bool_)
    for positions in (pair_starts, pair_starts + 1):
        is_duplicate[
            (sorted_keys[positions] & (np.uint64(1) << index_bits) - np.uint64(1)).view(
                np.int64
            )
        ] = True
    return is_duplicate


def _flat_passage_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return to_list_array(offsets * NUM_FEATURES, features.ravel())
