import os
import random
from collections import defaultdict
from functools import cache
from itertools import permutations
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    run_corpus_sql,
    generate_text,
    with_conflicting_columns,
)
from varve.llm import queries, tokens
from varve.llm.packing import Packer, best_fit, lower_bound

FRAGMENTS = [*"aZ9é漢😀 \n\t\r.,!?' \u0085　\x1c", "'s", "  ", "the", "<|endoftext|>"]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both_tokenizers(name=queries.TOKENIZER_FILE):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.WordwiseTokenizer(tokenizer_json)


def expected_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = [
            *both_tokenizers()[0].encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed_pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_wordwise_tokenization_matches_full_text_tokenization(name, texts):
    reference, wordwise = both_tokenizers(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert wordwise.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 2000)
    reference, wordwise = both_tokenizers()
    for text in (generate_text(seed % 3, 50) for seed in range(9)):
        assert wordwise.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=6))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths):
    optimum = min(
        best_fit(np.array(order), 24).max() + 1 for order in permutations(lengths)
    )
    assert sum(lengths) / 24 <= lower_bound(np.array(lengths), 24) <= optimum


def test_lower_bound_is_tighter_than_volume_bound_and_best_fit_picks_fullest_bin():
    assert lower_bound(np.array([35] * 10), 100) == 5
    assert best_fit(np.array([7, 4, 4, 2, 3]), 10).tolist() == [0, 1, 1, 1, 0]


def test_sample_data_is_packed_tightly_with_correct_token_ids(spark, tiny_dir):
    packed = queries.packed_pieces(spark, tiny_dir).collect()
    expected = expected_pieces(
        run_corpus_sql(tiny_dir, "SELECT doc_id, text FROM documents"), 1024
    )
    assert_rows_equal(
        [row[:5] for row in packed], [(*piece, crc32(ids)) for *piece, ids in expected]
    )
    assert (
        count_sequences(packed, 1024) <= 1.02 * sum(row.length for row in packed) / 1024
    )


def test_sequences_preserve_token_ids_of_edge_case_rows(frame):
    docs = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, generate_text(0, 9000)),
    ]
    docs += [(6, "again and again")] * 40
    packer = Packer(16, partition_pieces=900)
    pieces = packer.cut(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, docs)), str(tokenizer_file()), 2
    )
    actual = []
    for sequence in packer.sequences(pieces).collect():
        byte_offsets = [4 * piece.offset for piece in sequence.pieces] + [
            len(sequence.ids)
        ]
        assert byte_offsets[-1] <= 4 * 16
        for piece, start, end in zip(sequence.pieces, byte_offsets, byte_offsets[1:]):
            actual.append((piece.doc_id, piece.piece, bytes(sequence.ids[start:end])))
    assert_rows_equal(
        actual, [(doc_id, n, ids) for doc_id, n, _, _, ids in expected_pieces(docs, 16)]
    )


def test_exchanges_between_partitions_with_optimality_gap_reduce_sequence_count(frame):
    rng = random.Random(0)
    pieces = frame(
        "id bigint, length bigint", [(n, rng.randint(15, 45)) for n in range(900)]
    )
    baseline, exchanged = (
        Packer(100, 60, exchanges).place(pieces).collect() for exchanges in (0, 3)
    )
    assert_rows_equal([row[:2] for row in exchanged], pieces)
    assert count_sequences(exchanged, 100) < count_sequences(baseline, 100)
    assert sum(row.gap > 0 for row in exchanged) < sum(row.gap > 0 for row in baseline)
