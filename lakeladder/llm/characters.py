"""Vectorized word tokenization and hashing over a batch of texts stored as one code point array."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import xxhash

from lakeladder.llm.arrays import splitmix64, offsets, parent_indices

SPACE, SYMBOL, DIGIT, LETTER, IDEOGRAPH = range(5)

# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x34000),
)
_LETTER_CODE_POINT_LIMIT = 0x34000

_HASH_BASE = 0xD1342543DE82EF95
_POWERS_STEP = 1 << 20
# Long strings can be crafted to collide under a polynomial hash, so they use xxHash instead.
_MAX_POLYNOMIAL_LENGTH = 256


@dataclass(frozen=True)
class Spans:
    """Ordered character spans. ``bounds`` holds the offsets of each text's spans."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owner(self) -> np.ndarray:
        return parent_indices(self.bounds)


@dataclass(frozen=True)
class CharBuffer:
    """Concatenated, newline-terminated texts as code points. ``bounds`` holds the text offsets."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> CharBuffer:
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(code_points, offsets([len(text) + 1 for text in texts]))

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class of each code point. Combining marks are classified as letters."""
        return _char_class_table().take(self.points)

    @cached_property
    def lower(self) -> CharBuffer:
        """A lowercase copy of the buffer with the same character offsets."""
        return CharBuffer(_lowercase_table().take(self.points), self.bounds)

    def is_upper(self, indices: np.ndarray) -> np.ndarray:
        return self.points[indices] != self.lower.points[indices]

    def runs(self, char_classes: np.ndarray) -> Spans:
        """Return runs of the same nonzero character class. Each ideograph gets its own span."""
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == IDEOGRAPH
        )
        in_span = char_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_span)
        ends = np.flatnonzero(is_boundary[1:] & in_span) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of consecutive letters and digits."""
        return self.runs(
            np.array([0, 0, LETTER, LETTER, IDEOGRAPH], np.uint8).take(self.kinds)
        )

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        decoded = self.points.tobytes().decode("utf-32-le")
        return [
            decoded[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span's content, independent of its position."""
        _, inverse_powers = _hash_base_powers(len(self.points) // _POWERS_STEP + 1)
        hashes = splitmix64(
            (self._prefix_sums[ends] - self._prefix_sums[starts])
            * inverse_powers[starts]
        )
        for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
            hashes[i] = xxhash.xxh64_intdigest(
                self.points[starts[i] : ends[i]].tobytes()
            )
        return hashes

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the sliding window starting at each character. Matches :meth:`hashes` for small widths.

        Windows that extend past the end of a text reuse the hash of its first window, or of the
        entire text if it is shorter than ``width``.
        """
        starts = self.bounds[:-1]
        ends = self.bounds[1:] - 1
        terms = np.zeros(len(self.points) + width - 1, np.uint64)
        terms[: len(self.points)] = self.points + 1
        hashes = splitmix64(_rolling_hashes(terms, width))
        is_short = ends - starts < width
        if is_short.any():
            hashes[starts[is_short]] = self.hashes(starts[is_short], ends[is_short])
        hashes[np.maximum(ends[:, None] - np.arange(width), starts[:, None])] = hashes[
            starts, None
        ]
        return hashes

    @cached_property
    def _prefix_sums(self) -> np.ndarray:
        powers, _ = _hash_base_powers(len(self.points) // _POWERS_STEP + 1)
        terms = np.zeros(len(self.points) + 1, np.uint64)
        np.multiply(self.points + 1, powers[: len(self.points)], out=terms[1:])
        return np.cumsum(terms, out=terms)


def _rolling_hashes(terms: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each ``width``-term window by combining two smaller ones."""
    if width == 1:
        return terms
    prefix_width = 1 if width % 2 else width // 2
    suffix_hashes = _rolling_hashes(terms, width - prefix_width)
    hashes = suffix_hashes[prefix_width:] * pow(_HASH_BASE, prefix_width, 1 << 64)
    hashes += (terms if width % 2 else suffix_hashes)[: len(hashes)]
    return hashes


@lru_cache(maxsize=1)
def _hash_base_powers(steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Precompute successive powers of the hash base and its inverse, modulo 2**64."""
    inverse = pow(_HASH_BASE, -1, 1 << 64)
    count = steps * _POWERS_STEP
    return tuple(
        np.full(count, base, np.uint64).cumprod() for base in (_HASH_BASE, inverse)
    )


@cache
def _char_class_table() -> np.ndarray:
    class_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT}
    char_classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    char_classes[:_LETTER_CODE_POINT_LIMIT] = [
        (
            SPACE
            if char.isspace()
            else class_by_category.get(unicodedata.category(char)[0], SYMBOL)
        )
        for char in map(chr, range(_LETTER_CODE_POINT_LIMIT))
    ]
    for start, end in _UNSPACED_RANGES:
        char_classes[start:end][char_classes[start:end] == LETTER] = IDEOGRAPH
    return char_classes


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_LETTER_CODE_POINT_LIMIT] = [
        ord(chr(code_point).lower()[0])
        for code_point in range(_LETTER_CODE_POINT_LIMIT)
    ]
    return table
