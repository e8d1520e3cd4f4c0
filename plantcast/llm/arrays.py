"""NumPy views over a task's text data, for vectorized processing without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table by byte value: 1 for word bytes, 0 for whitespace.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_blocks(
    batches: Iterable[pa.Array], block_bytes: int
) -> Iterator[pa.Array]:
    """Rebatch texts in their original order, yielding each block as soon as it reaches `block_bytes`."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        # Add a fixed per-row overhead, which also limits the size of a block of empty texts.
        cumulative_bytes = sizes_to_offsets(pc.binary_length(batch).to_numpy() + 64)
        start = 0
        while (
            stop := np.searchsorted(
                cumulative_bytes, cumulative_bytes[start] + remaining_bytes
            )
        ) <= len(batch):
            yield pa.concat_arrays([*pending, batch[start:stop]])
            pending = []
            remaining_bytes = block_bytes
            start = stop
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= cumulative_bytes[-1] - cumulative_bytes[start]
    if pending:
        yield pa.concat_arrays(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given contiguous group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array."""
    return (
        sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        lists.flatten().to_numpy(),
    )


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and raw bytes of a string or binary array."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word offsets and hashes for a block of texts, indexed consecutively across the block.

    `data` contains each text followed by a space, at the offsets in `text_starts`. Word `i` is
    `data[starts[i]:ends[i]]`, and text `t` spans word indices `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into words and hash them. A word is a run of bytes flagged in the `word_bytes` lookup table."""
        text_starts, text_bytes = unpack_binary_array(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = text_bytes.tobytes() + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), np.bool_), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()

        chunk_counts = (ends - starts + 7) >> 3
        word_idx, chunk_idx = expand_group_indices(chunk_counts)
        offsets = starts[word_idx] + 8 * chunk_idx
        chunks = (
            np.ndarray(len(data) - 7, "<u8", data, strides=1)[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[word_idx] - offsets, 8)]
        )
        hashes = np.add.reduceat(
            mix64(chunks + (chunk_idx + 1).view(np.uint64) * _HASH_MULTIPLIER),
            sizes_to_offsets(chunk_counts)[:-1],
        )
        return cls(
            data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            hashes,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes are invalid where the n-gram runs past the end of its text."""
        combined = self.hashes.copy()
        for step in range(1, ngram_size):
            combined *= _HASH_MULTIPLIER
            combined[:-step] += self.hashes[step:]
        return mix64(combined)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the bytes of each word in the index range [start, stop)."""
        return [
            self.data[a:b]
            for a, b in zip(
                self.starts[start:stop].tolist(), self.ends[start:stop].tolist()
            )
        ]
