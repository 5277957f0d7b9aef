"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of LZ phrase sets.

The measure is from Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv
Jaccard Distance" (2017).
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.llm.tasks import (
    apply_to_column,
    in_blocks,
    list_array,
    run_bounds,
    text_or_empty,
)
from varve.llm.words import RangeHashes, expand

# Hashes per signature; enough to estimate similarity to within about 0.03.
SIGNATURE_SIZE = 256

_HASH_BITS = 31


def fingerprint(text: Column | str = "text", size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the full text, as ascending integers.

    The result depends only on the code points, so equal texts have equal fingerprints. Null or
    empty text gives an empty fingerprint, and the size limit applies however long the text is.
    """
    return fingerprints([text], size)[0]


def fingerprints(texts: Sequence[Column | str], size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with the fingerprint of each text. Duplicates in a batch are parsed once."""

    def fingerprint_batch(rows: pa.ListArray) -> pa.ListArray:
        encoded = rows.flatten().dictionary_encode()
        signatures = in_blocks(
            partial(_compute_signatures, size=size), encoded.dictionary
        )
        return list_array(
            signatures.take(encoded.indices), rows.value_lengths().to_numpy()
        )

    return apply_to_column(
        fingerprint_batch, F.array(*map(text_or_empty, texts)), "array<array<int>>"
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The smallest hashes of the union form a random sample, and the estimate is the fraction found in
    both sets. It is exact if the union has at most ``size`` phrases, and 1 for two empty texts.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(sample, F.array_intersect(left, right))
    return 1 - (F.size(sample) - F.size(intersection)) / F.greatest(
        F.size(sample), F.lit(1)
    )


def _phrase_lengths(text: str) -> list[int]:
    """Return the phrase lengths of a text's LZ78 parse. The last phrase may be a duplicate."""
    trie = node = {}
    lengths, length = [], 1
    for character in text:
        if character in node:
            node = node[character]
            length += 1
        else:
            node[character] = {}
            lengths.append(length)
            node, length = trie, 1
    return lengths if length == 1 else [*lengths, length - 1]


def _compute_signatures(texts: list[str], size: int) -> pa.ListArray:
    lengths_by_text = [_phrase_lengths(text) for text in texts]
    lengths = np.fromiter(chain.from_iterable(lengths_by_text), np.int64)
    ends = np.cumsum(lengths)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    hashes = RangeHashes(code_points).of(ends - lengths, ends) >> (64 - _HASH_BITS)

    text_ids = np.repeat(
        np.arange(len(texts)), [len(phrases) for phrases in lengths_by_text]
    )
    packed_keys = np.sort(text_ids << _HASH_BITS | hashes.view(np.int64))
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << _HASH_BITS)
    counts = np.minimum(np.diff(offsets), size)
    text_idx, rank = expand(counts)
    return list_array(packed_keys[offsets[text_idx] + rank] % 2**_HASH_BITS, counts)
