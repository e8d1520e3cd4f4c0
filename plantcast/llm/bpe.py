"""Vectorized byte-level BPE that applies merges to an entire batch of text at once.

Each task stores the distinct words from its partition as a single linked list of tokens. An inverted index maps each
mergeable pair to its positions. Merges are applied in rank order, at all matching positions at once, and only the
adjacent pairs are reindexed. No shuffle is required.
"""

import base64
import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    unpack_binary_array,
    iter_text_blocks,
)
from plantcast.llm.corpus import map_texts

# Pre-tokenization pattern that splits text into independently encoded words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text per merge batch. Larger batches deduplicate more words but use more memory.
MERGE_BATCH_BYTES = 8 << 20

_NONE = -1
_SLICE_SIZE = 1 << 18
# A Unicode noncharacter, guaranteed never to be assigned.
_UNASSIGNED = 0xFFFF


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by ID (also their merge rank), plus every token pair that concatenates to another token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks. All 256 single bytes must have a rank so any text can be encoded."""
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(f"{len(missing)} single bytes have no rank")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(tokens, byte_ids, pairs.copy(), pair_ranks.astype(np.int32), pattern)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token ID for each pair, or -1 if the pair cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        pair_idx = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[pair_idx] == pair_keys, self.pair_ranks[pair_idx], _NONE
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = MERGE_BATCH_BYTES
) -> DataFrame:
    """Tokenize `text`, adding or replacing the `token_ids` and `n_tokens` columns.

    No string is treated as a special token. Null or empty text yields no tokens.
    """
    ids = map_texts(
        partial(encode_texts, vocabulary=vocabulary), "text", "array<int>", batch_bytes
    )
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null if the list is null or has an unknown ID."""
    tokens = vocabulary.tokens
    return df.withColumn(
        "decoded",
        F.arrow_udf(lambda id_lists: decode_lists(id_lists, tokens), "binary")(
            "token_ids"
        ),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = MERGE_BATCH_BYTES
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_lists(ids, vocabulary.tokens)], ["ids", "bytes"]
        )

    round_trip_df = docs.withColumn(
        "decoded",
        map_texts(
            round_trip, "text", "struct<ids: array<int>, bytes: binary>", batch_bytes
        ),
    )
    ids = F.col("decoded.ids")
    return round_trip_df.withColumns(
        {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "decoded": F.col("decoded.bytes"),
        }
    )


def decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each token ID list in an Arrow batch to bytes."""
    return pa.concat_arrays(
        [
            _ids_to_bytes(id_lists[i : i + 256], tokens)
            for i in range(0, len(id_lists), 256)
        ]
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a block of texts to token IDs, splitting each distinct chunk and encoding each distinct word only once."""
    chunks_by_text, chunks = _dictionary_encode_lists(
        _split_into_chunks(texts, vocabulary.pattern)
    )
    match_batches = (
        _split(block.to_pylist(), vocabulary.pattern)
        for block in iter_text_blocks([chunks], _SLICE_SIZE)
    )
    words_by_chunk, words = _dictionary_encode_lists(
        pa.concat_arrays(
            [pa.array(batch, pa.list_(pa.binary())) for batch in match_batches]
        )
    )
    merge_state = _MergeState(words, vocabulary)
    if not merge_state.run(one_per_word=False):
        merge_state = _MergeState(words, vocabulary)
        merge_state.run(one_per_word=True)
    return _expand_to_token_ids(
        chunks_by_text, _expand_to_token_ids(words_by_chunk, merge_state.ids_by_word())
    )


def _split_into_chunks(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Split each text into chunks without breaking any regex match.

    A `SPLIT_PATTERN` match never spans a visible character followed by a space, so it is safe to split there.
    """
    offsets, data = unpack_binary_array(texts)
    if pattern != SPLIT_PATTERN:
        return to_list_array(np.arange(len(offsets)), texts)
    split_points = (
        np.flatnonzero(
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        + 1
    )
    text_starts = split_points.searchsorted(offsets)
    chunk_offsets = np.insert(split_points, text_starts, offsets)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return to_list_array(text_starts + np.arange(len(offsets)), chunks)


def _split(chunks: list[str], pattern: str) -> list[list[str]]:
    """Return all matches of `pattern` in each chunk.

    `regex` supports newer Unicode versions than the tokenizer libraries. For compatibility with those libraries,
    letters and digits recognized by `regex` but not by Arrow are matched as unassigned code points.
    """
    compiled = regex.compile(pattern)
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(set("".join(chunks)))), pa.string()
    )
    unsupported_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    if not unsupported_chars:
        return [compiled.findall(chunk, concurrent=False) for chunk in chunks]
    char_map = dict.fromkeys(map(ord, unsupported_chars), _UNASSIGNED)
    return [
        [
            chunk[slice(*match.span())]
            for match in compiled.finditer(chunk.translate(char_map))
        ]
        for chunk in chunks
    ]


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode list values, returning the index lists and the dictionary of distinct values."""
    encoded = lists.values.dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary


def _expand_to_token_ids(
    index_lists: pa.ListArray, id_lists: pa.ListArray
) -> pa.ListArray:
    """Replace each dictionary index with its token IDs, flattening the result within each list."""
    expanded = id_lists.take(index_lists.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(index_lists.offsets), expanded.values
    )


class _MergeState:
    """BPE merge state: a doubly linked list of tokens with a sentinel before and after each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        offsets, data = unpack_binary_array(words)
        self._vocabulary = vocabulary
        self._gaps = offsets + np.arange(len(offsets))
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, _NONE)
        size = len(self._tokens)
        self._next = np.arange(1, size + 1, dtype=np.int32)
        self._previous = np.arange(-1, size - 1, dtype=np.int32)
        # Current rank of the pair starting at each position. Index entries with a different rank are stale.
        self._ranks = np.full(size, _NONE, np.int32)
        self._places_by_rank: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

        # A word already in the vocabulary is encoded as one token, even if no merge sequence produces it.
        word_ids = (
            pc.index_in(words, value_set=vocabulary.tokens).fill_null(_NONE).to_numpy()
        )
        self._tokens[:-1][np.repeat(word_ids != _NONE, np.diff(self._gaps))] = _NONE
        self._tokens[self._gaps[:-1][word_ids != _NONE] + 1] = word_ids[
            word_ids != _NONE
        ]
        for start in range(0, size - 1, _SLICE_SIZE):
            self._index(
                np.arange(start, min(start + _SLICE_SIZE, size - 1), dtype=np.int32)
            )

    def run(self, one_per_word: bool) -> bool:
        """Apply all merges in ascending rank order, breaking ties by leftmost position.

        In a trained vocabulary, a merge never creates a lower-ranked pair, so all its positions can be merged at once.
        If that assumption fails, abort and return False. Setting `one_per_word` avoids this by merging only one
        position per word at a time.
        """
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._places_by_rank.pop(rank))
            if not len(positions := np.sort(positions[self._ranks[positions] == rank])):
                continue
            if one_per_word:
                is_leftmost = (
                    np.diff(self._gaps.searchsorted(positions), prepend=-1) > 0
                )
                self._index(positions[~is_leftmost])
                self._merge(positions[is_leftmost], rank)
            else:
                self._merge(self._without_overlaps(positions), rank)
                if self._waiting and self._waiting[0] < rank:
                    return False
        return True

    def ids_by_word(self) -> pa.ListArray:
        """Return the current token IDs for each word."""
        has_token = self._tokens != _NONE
        return to_list_array(
            np.cumsum(has_token, dtype=np.int32)[self._gaps], self._tokens[has_token]
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._tokens[right_positions] = self._ranks[right_positions] = _NONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self._previous[positions]
        if (is_adjacent := next_positions[:-1] == positions[1:]).any():
            self._note_passing_pairs(rank, self._tokens[positions[1:][is_adjacent]])
            prev_positions = prev_positions[np.append(True, ~is_adjacent)]
        self._tokens[positions] = rank
        self._index(np.concatenate([prev_positions, positions]))

    def _note_passing_pairs(self, rank: int, neighbour_ids: np.ndarray) -> None:
        """Check transient pairs between adjacent merges, and enqueue one of lower rank, if any, so `run` detects it."""
        transient_ranks = self._vocabulary.merged(
            np.full(len(neighbour_ids), rank), neighbour_ids
        )
        if len(
            lower_ranks := transient_ranks[
                (transient_ranks != _NONE) & (transient_ranks < rank)
            ]
        ):
            heapq.heappush(self._waiting, int(lower_ranks[0]))

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._ranks[positions] = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._places_by_rank:
                heapq.heappush(self._waiting, rank)
            self._places_by_rank.setdefault(rank, []).append(positions[start:stop])


def _ids_to_bytes(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NONE).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    decoded = pc.binary_join(
        to_list_array(
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
            token_bytes,
        ),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)
