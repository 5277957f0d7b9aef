"""Tests for language identification. Each synthetic language is defined by an alphabet."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from varve.llm import language, queries
from varve.llm.language import train_language_model, viterbi

LABELLED_TEXT_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghmnop", "cy": "абвгдежз"}


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (lang, generate_text(n, 80, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(None, generate_text(0, 900, "abcd")), ("aa", None), ("bb", ""), rows[0]]
    return train_language_model(
        with_conflicting_columns(frame(LABELLED_TEXT_SCHEMA, rows))
    )


def test_predicts_language_of_held_out_sample_documents(spark, data_root):
    predictions = queries.document_languages(spark, f"{data_root}/sf0.01")
    docs = queries.read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = predictions.join(docs.select("doc_id", "lang"), "doc_id").collect()
    held_out_matches = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        0.15 < len(held_out_matches) / len(rows) < 0.25
        and np.mean(held_out_matches) >= 0.95
    )


def test_splits_mixed_text_at_language_boundaries(frame, model):
    parts = [
        (lang, generate_text(n, n, ALPHABETS[lang]))
        for lang, n in zip(ALPHABETS, (60, 25, 1))
    ]
    mixed_text = "😀 " + ", ".join(part for _, part in parts)
    loanword_text = f"{parts[0][1]} ponmop {parts[0][1]}"
    mixed_row, loanword_row = sorted(
        model.identify(
            frame(DOCUMENT_SCHEMA, [(1, mixed_text), (2, loanword_text)])
        ).collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in mixed_row.spans
    ] == parts
    assert mixed_row.lang == "aa" and 0.6 < mixed_row.score < 0.8
    assert [span.lang for span in loanword_row.spans] == [
        "aa"
    ] and loanword_row.score > 0.99


def test_returns_one_prediction_per_edge_case_row(frame, model):
    long_text = (
        generate_text(1, 10_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 30_000, ALPHABETS["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ½"),
        (4, long_text),
        (None, "где"),
        (5, "dab"),
        (5, "dab"),
    ]
    predictions = model.identify(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))
    ).select("doc_id", "lang")
    expected = ["und", "und", "und", "bb", "cy", "aa", "aa"]
    assert_rows_equal(
        predictions, [(doc_id, lang) for (doc_id, _), lang in zip(rows, expected)]
    )
    assert (
        model.identify(frame(DOCUMENT_SCHEMA, [(1, "漢字")])).first().lang in ALPHABETS
    )
    assert model.identify(frame(DOCUMENT_SCHEMA, [])).isEmpty()


def test_predicts_undetermined_without_training_data(frame):
    predictions = train_language_model(frame(LABELLED_TEXT_SCHEMA, [])).identify(
        frame(DOCUMENT_SCHEMA, [(1, "word")])
    )
    assert_rows_equal(predictions.drop("spans"), [(1, "und", 0.0)])


def test_rejects_too_many_languages(frame, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(frame(LABELLED_TEXT_SCHEMA, ALPHABETS.items()))


def test_viterbi_matches_brute_force():
    def score_path(rows, path):
        return rows[np.arange(len(rows)), list(path)].sum() - 1.5 * np.count_nonzero(
            np.diff(path)
        )

    offsets = np.cumsum([0, 0, 6, 1, 0, 7, 3, 7, 2, 0])
    scores = np.random.default_rng(0).normal(0, 2, (offsets[-1], 3))
    actual = viterbi(scores, offsets, 1.5)
    for span in (slice(*bounds) for bounds in pairwise(offsets)):
        paths = product(range(3), repeat=len(scores[span]))
        assert tuple(actual[span]) == max(
            paths, key=lambda path: score_path(scores[span], path)
        )
