"""Vectorized word splitting and hashing on flat NumPy arrays, avoiding per-word loops in tasks."""

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

_BASE = 0x9E3779B97F4A7C15

# All cased code points are below this value.
_CASED_CHARACTERS = 0x20000


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def between_spaces() -> np.ndarray:
    """Return character classes for splitting on whitespace: 0 for whitespace, else 1."""
    return (~np.strings.isspace(all_characters())).astype(np.uint8)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and each repeat's 0-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


class RangeHashes:
    """64-bit polynomial hashes of any range of a sequence, each in O(1) using prefix sums."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_BASE, -len(values), 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the half-open ranges. Equal content has the same hash regardless of position."""
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return splitmix64_mix(
            shifted * self._unshift + (ends - starts).astype(np.uint64)
        )


class Words:
    """A batch of texts, concatenated with newlines around each and split into words.

    ``char_classes`` maps each code point to a class. A word is a maximal run of one nonzero class.
    Word i is ``original[starts[i]:ends[i]]``, and text t has the words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: Sequence[str], char_classes: np.ndarray):
        joined = "\n".join(["", *texts, ""])
        self.original = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.kinds = char_classes.take(self.original)
        boundaries = np.flatnonzero(self.kinds[1:] != self.kinds[:-1]) + 1
        start_idx = np.flatnonzero(self.kinds[boundaries])
        self.starts = boundaries[start_idx]
        self.ends = boundaries[start_idx + 1]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def characters(self) -> RangeHashes:
        """Case-insensitive hashes of character ranges."""
        return RangeHashes(_lowercase_table().take(self.original))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.characters.of(self.starts, self.ends)


@cache
def _lowercase_table() -> np.ndarray:
    characters = all_characters()
    characters[:_CASED_CHARACTERS] = np.strings.lower(characters[:_CASED_CHARACTERS])
    return characters.view(np.uint32)
