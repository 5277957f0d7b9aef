"""Hashing, MinHash sketches and exact Jaccard similarity for word n-grams (shingles)."""

from collections.abc import Sequence

import numpy as np

from varve.llm.words import RangeHashes, Words, between_spaces, expand, splitmix64_mix

SKETCH_TOKENS = 128
SKETCH_TYPE = np.dtype("<u2")

_MULTIPLIERS = (
    splitmix64_mix(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)

# Intersection sizes are computed by multiplying binary matrices, in blocks of this many cells.
_MATRIX_CELLS = 2**22


def hash_shingles(
    texts: Sequence[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-insensitive hash and text index of each ``shingle_size``-word shingle.

    A shorter or empty text produces a single shingle containing all of its words.
    """
    words = Words(texts, between_spaces())
    text_idx, offsets = expand(np.maximum(words.counts - shingle_size + 1, 1))
    starts = words.first[text_idx] + offsets
    ends = np.minimum(starts + shingle_size, words.first[text_idx + 1])
    return RangeHashes(words.hashes).of(starts, ends), text_idx


def minhash_sketch(texts: Sequence[str], shingle_size: int) -> np.ndarray:
    """Return a MinHash sketch per text. The match rate between two estimates Jaccard similarity."""
    hashes, text_idx = hash_shingles(texts, shingle_size)
    values = hashes.astype(np.uint32)
    starts = np.searchsorted(text_idx, np.arange(len(texts)))
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in _MULTIPLIERS
    ]
    return np.stack(min_hashes, axis=1).astype(SKETCH_TYPE)


def jaccard_similarities(
    hashes: np.ndarray, set_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the ``left`` and ``right`` sets."""
    num_sets = set_ids.max() + 1
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    encoded_pairs, _ = np.unique(shingle_ids * num_sets + set_ids, return_counts=True)
    shingle_ids, set_ids = np.divmod(encoded_pairs, num_sets)
    set_sizes = np.bincount(set_ids)

    # A shingle that occurs in only one set is in no intersection, so it needs no matrix column.
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    set_ids = set_ids[shared_mask]
    intersections = np.zeros((len(left), len(right)))
    num_columns = np.count_nonzero(is_shared)
    block_width = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, num_columns, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        matrix = np.zeros((num_sets, min(block_width, num_columns - start)), np.float32)
        matrix[set_ids[block], columns[block] - start] = 1
        intersections += matrix[left] @ matrix[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
