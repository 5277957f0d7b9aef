"""Tests for the corpus pipeline. A made-up word stands in for toxic content."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from varve.llm import queries
from varve.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def folder_of(frame, tmp_path):
    def write_corpus(docs, labels):
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, docs)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        frame(LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder_of):
    passage = generate_text("passage", 60) + "."
    clean = {n: generate_text(n, 120) + "." for n in range(100)} | {
        100: None,
        None: generate_text("nameless", 9),
    }
    clean |= {
        101: f"{generate_text(101, 90)}.\n{passage}",
        102: generate_text("book", 20_000),
    }
    toxic = {n: generate_text(n, 120) + " zorkwit" for n in range(200, 240)}
    duplicates = {300: clean[1], 301: clean[2] + " Reposted.", 302: ""}
    overlapping = {400: f"{passage}\n{generate_text(400, 90)}."}
    texts = [*(clean | toxic | duplicates | overlapping).items(), (3, clean[3])]
    rows = [(n, text, None, ["a", "b", None][(n or 0) % 3], None) for n, text in texts]
    labels = [(n, 1, int(n in toxic)) for n in (*range(0, 100, 2), *range(200, 240, 2))]
    source_dir = folder_of(rows, labels)

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source_dir))
        results[name] = docs.collect()

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert count_doc_ids("toxicity") == Counter([*clean, *duplicates, *overlapping, 3])
    assert count_doc_ids("near_duplicates") == Counter([*clean, *overlapping])
    deduped = results["repeated_passages"]
    assert {row.doc_id: row.text for row in deduped} == clean | {
        400: f"{generate_text(400, 90)}."
    }
    assert all(row.n_chars == len(row.text) for row in deduped if row.text)
    mixed_word_count = sum(
        len((row.text or "").split()) for row in results["source_mix"]
    )
    assert (
        abs(
            mixed_word_count
            - 1.5 * sum(len((row.text or "").split()) for row in deduped)
        )
        <= 10_200
    )
    assert set(count_doc_ids("source_mix").values()) == {1, 2}
    assert Counter(
        row.doc_id for row in results["packing"] if row.piece == 0
    ) == count_doc_ids("source_mix")


def test_cleaned_token_sequences_can_be_rebuilt_from_output_alone(spark, folder_of):
    passage = generate_text("passage", 60) + "."
    cleaned = {n: generate_text(n, 100 + 20 * n) + "." for n in range(1, 13)} | {
        0: passage
    }
    rows = [
        (n, f"{passage} {text}" if n else text, None, "a", None)
        for n, text in cleaned.items()
    ]
    pieces = corpus_pipeline.run(spark, folder_of(rows, [])).collect()

    sequences = defaultdict(list)
    tokens_by_doc = defaultdict(dict)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        sequences[piece.sequence_id] += ids
        assert tokens_by_doc[piece.doc_id].setdefault(piece.start, ids) == ids
    assert max(map(len, sequences.values())) <= queries.SEQUENCE_TOKENS
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    for n, text in cleaned.items():
        actual = [token for _, ids in sorted(tokens_by_doc[n].items()) for token in ids]
        assert actual == [*tokenizer.encode(text).ids, queries.END_OF_DOCUMENT_ID]


def test_empty_corpus_passes_through_all_stages(spark, folder_of):
    packed = corpus_pipeline.run(spark, folder_of([], []))
    assert packed.isEmpty() and "sequence_id" in packed.columns
