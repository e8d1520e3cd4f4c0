"""Candidate segment generation and span-level feature extraction for PII detection."""

import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np

from plantcast.llm.pii_patterns import (
    extract_digits,
    iban_remainder,
    is_ipv4,
    passes_luhn,
)
from plantcast.llm.semi_crf import Segments

# Maximum entity length, in tokens (alphanumeric runs or single punctuation marks) and in words.
MAX_TOKENS = 16
MAX_WORDS = 8

# Context words that can precede an entity containing no digit or `@`.
CUE_WORDS = "password passwort passwd pwd secret token key bearer name mr mrs ms dr prof herr frau mme sr sra".split()
# Prefilter: a text that does not match this pattern has no candidates.
PII_HINT_PATTERN = rf"(?i)[0-9@]|(?:\b|_)(?:dot|{'|'.join(CUE_WORDS)})(?:\b|_)"

_TOKEN = re.compile(r"([^\W_]+|\S)")
_TOKEN_HINT_PATTERN = re.compile("[0-9@]|^[dD][oO][tT]$")
_CUES = frozenset(CUE_WORDS)
_CUE_WINDOW = 4
_IBAN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_HEX = re.compile("[0-9a-fA-F]+")
_PART_SIZE = 8192


class Tokens:
    """A tokenized text. Token features are computed lazily, only for tokens that a candidate needs."""

    def __init__(self, text: str):
        parts = _TOKEN.split(text)
        self.text = text
        self.words = parts[1::2]
        self._gaps = parts[0::2]
        offsets = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        self.starts = offsets[:-1:2].tolist()
        self.ends = offsets[1::2].tolist()

    def candidates(self) -> Iterator[Segments]:
        """Yield bounded batches of short single-line spans that contain a digit, `@` or "dot", or follow a cue word."""
        ranges = self._ranges()
        while batch := list(islice(ranges, _PART_SIZE)):
            starts, ends = zip(*batch)
            left_ctx = {start: self._edge(start, -1) for start in set(starts)}
            right_ctx = {end: self._edge(end - 1, 1) for end in set(ends)}
            shapes = {
                i: _token_shape(self.words[i])
                for i in {i for start, end in batch for i in range(start, end)}
            }
            features = [
                self._describe(start, end, shapes, left_ctx[start], right_ctx[end])
                for start, end in batch
            ]
            yield Segments(
                np.array(starts, np.int32),
                np.array(ends, np.int32),
                np.array(features, np.uint32),
            )

    def _ranges(self) -> Iterator[tuple[int, int]]:
        words, gaps = self.words, self._gaps
        ignored = {
            word
            for word in set(words)
            if not _TOKEN_HINT_PATTERN.search(word) and word.lower() not in _CUES
        }
        trigger_indices = [i for i, word in enumerate(words) if word not in ignored]
        hint_indices = {i for i in trigger_indices if words[i].lower() not in _CUES}
        after_cue = {
            i + step
            for i in trigger_indices
            if i not in hint_indices
            for step in range(1, _CUE_WINDOW + 1)
        }
        for start in sorted(
            after_cue
            | {i - offset for i in hint_indices for offset in range(MAX_TOKENS)}
        ):
            if not (
                0 <= start < len(words)
                and (words[start].isalnum() or words[start] in "+(")
            ):
                continue
            num_gaps, words_since_hint = 0, MAX_WORDS
            for i in range(start, min(start + MAX_TOKENS, len(words))):
                if i > start and gaps[i]:
                    num_gaps = num_gaps + 1
                    words_since_hint = words_since_hint + 1
                    # An entity never has more than three consecutive words without a hint token.
                    if (
                        "\n" in gaps[i]
                        or num_gaps == MAX_WORDS
                        or min(num_gaps, words_since_hint - 1) > 3
                    ):
                        break
                if i in hint_indices:
                    words_since_hint = 0
                if (words_since_hint < MAX_WORDS or start in after_cue) and words[
                    i
                ].isalnum():
                    yield start, i + 1

    def _edge(self, index: int, direction: int) -> tuple[str, list[int]]:
        """Return the nearest context word and the feature hashes for a segment's left (-1) or right (1) boundary."""
        separator, neighbours, pos = "", [], index
        while len(neighbours) < 2 and abs(pos - index) < 6:
            gap = self._gaps[pos + (direction > 0)]
            if not 0 <= (pos := pos + direction) < len(self.words):
                separator += " " * (not neighbours)
                break
            if not neighbours:
                separator += " " * bool(gap) + (
                    "" if self.words[pos].isalnum() else self.words[pos]
                )
            if self.words[pos].isalnum():
                neighbours.append(self.words[pos])
        near, far = (*neighbours, "", "")[:2]
        no_space = " " not in separator
        shape = _token_shape(self.words[index])[0]
        near_shape = _token_shape(near)[0]
        features = (
            self.words[index].lower(),
            separator[:3],
            f"{no_space}{near_shape}",
            f"{shape}{separator == ' '}{near_shape}",
        )
        features += near.lower(), far.lower()
        return near.lower(), _hash_features(features, 100 + 50 * direction)

    def _describe(
        self, start: int, end: int, shapes: dict, left_ctx: tuple, right_ctx: tuple
    ) -> list[int]:
        span_text = self.text[self.starts[start] : self.ends[end - 1]]
        spaced_shapes = [
            (" " if i > start and self._gaps[i] else "", shapes[i])
            for i in range(start, end)
        ]
        coarse_shape, fine_shape = (
            "".join([gap + shape[level] for gap, shape in spaced_shapes])
            for level in (0, 1)
        )
        classes = "".join(sorted(set(coarse_shape)))
        digits = extract_digits(span_text)
        words = coarse_shape.split(" ")
        compact_text = span_text.replace(" ", "")
        spelled_symbols = [
            word for word in ("at", "dot") if word in self.words[start:end]
        ]
        if 13 <= len(digits) <= 19 and classes.strip(" -") == "9":
            validation = f"luhn {passes_luhn(digits)}"
        elif _IBAN.fullmatch(compact_text):
            validation = f"iban {iban_remainder(compact_text) == 1}"
        else:
            validation = f"ip {is_ipv4(span_text)}" if coarse_shape == "9.9.9.9" else ""
        # Cross most features with the validation result: for checksummed numbers they are only informative together.
        features = (
            validation,
            f"{validation}{fine_shape}",
            f"{validation}{coarse_shape}",
            f"{validation}{classes}",
            f"{validation}{classes}{min(len(digits), 24)}",
            f"{validation}{classes}{min(len(span_text) // 4, 8)}",
            f"{len(words)} {'@' in span_text}",
            f"{words[0] in 'aAT'} {words[-1] in 'aAT'} {len(words) > 1}",
            f"{sum(word in 'aAT' for word in words)} {spelled_symbols}",
            f"{left_ctx[0]} {len(words) > 1} {bool(digits)}",
        )
        return [*_hash_features(features, 0), *left_ctx[1], *right_ctx[1]]


def _token_shape(token: str) -> tuple[str, str]:
    """Return a token's coarse shape (character class) and fine shape (class plus length, where informative)."""
    if not token.isalnum():
        return token, token
    if token.isdigit():
        return "9", f"9{{{min(len(token), 20)}}}"
    if token.isalpha() and (
        shape := "a" * token.islower() or "A" * token.isupper() or "T" * token.istitle()
    ):
        return shape, shape + "+" * (shape == "A" and len(token) >= 20)
    shape = "h" if _HEX.fullmatch(token) else "X" if token.isupper() else "x"
    return shape, f"{shape}{{{min(len(token) // 8, 4)}}}"


def _hash_features(features: tuple[str, ...], first_slot: int) -> list[int]:
    return [
        crc32(value.encode(), slot * 0x01000193 & 0xFFFFFFFF)
        for slot, value in enumerate(features, first_slot)
    ]
