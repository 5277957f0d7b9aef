"""Tests for toxicity scoring. All insults used here are made-up words."""

import random
from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from varve.llm import queries, toxicity
from varve.llm.logistic import SparseMatrix, fit_logistic, sigmoid

LABEL_SCHEMA = "doc_id bigint, insult int, toxic int"
INSULTS = ("zorkwit", "zorkwits", "quuxhead")


def score_texts(chain, frame, texts):
    scored = frame(DOCUMENT_SCHEMA, enumerate(texts)).select(
        "doc_id", chain.probabilities()
    )
    return [scores for _, scores in sorted(scored.collect())]


def test_classifies_held_out_sample_documents(spark, data_root):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labels = labels.withColumn("spam", 1 - labels.quality)
    chain = toxicity.train_chain(
        docs, labels.filter("doc_id % 4 != 0"), ["spam", "toxic"]
    )
    rejected = chain.probabilities()["toxic"] >= queries.TOXIC_PROBABILITY
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id").withColumn(
        "rejected", rejected
    )
    rejection_rates = dict(
        held_out.groupBy("toxic").agg(F.expr("avg(int(rejected))")).collect()
    )
    assert rejection_rates[1] >= 0.8 and rejection_rates[0] <= 0.01


def test_later_classifiers_train_on_out_of_fold_probabilities_of_capped_sample(
    frame, monkeypatch
):
    fit_spy = Mock(wraps=fit_logistic)
    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    rng = random.Random(0)
    docs = [
        (n, f"{generate_text(n, 30)} {rng.choice(INSULTS) * (n % 3 == 0)}")
        for n in range(400)
    ]
    labels = [
        (n, int(n % 3 == 0), None if n % 7 == 0 else int(n % 3 == 0))
        for n in range(410)
    ]
    docs += [(400, None), (401, ""), (None, "nameless"), docs[0], (1, None)]
    labels += [(None, 1, 1), (3, None, None), labels[4]]

    chain = toxicity.train_chain(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, docs)),
        with_conflicting_columns(frame(LABEL_SCHEMA, labels)),
        ["insult", "toxic"],
        max_rows=300,
        folds=3,
    )

    fold_fit_args = [call.args for call in fit_spy.call_args_list[:3]]
    final_features = fit_spy.call_args.args[0]
    chained_probs = final_features.value[
        final_features.column == final_features.width - 1
    ]
    assert final_features.height == 300 and chain.links[1][-1] > 0
    for features, targets, train_mask, *rest in fold_fit_args:
        out_of_fold_probs = sigmoid(
            features.times(fit_logistic(features, targets, train_mask, *rest))
        )[~train_mask]
        assert len(out_of_fold_probs) > 50 and np.allclose(
            chained_probs[~train_mask], out_of_fold_probs
        )

    long_text = generate_text("book", 100_000)
    texts = [
        "You ZORKWITTED one",
        long_text + " quuxhead" * 2000,
        "fine",
        f"{long_text} zorkwit",
        None,
        " ",
    ]
    scores = [row.toxic for row in score_texts(chain, frame, texts)]
    assert [score > 0.5 for score in scores] == [True, True, False, False, False, False]
    assert scores[-2:] == [0, 0]


def test_training_without_labels_predicts_non_toxic(frame):
    chain = toxicity.train_chain(
        frame(DOCUMENT_SCHEMA, [(1, "word")]), frame(LABEL_SCHEMA, []), ["toxic"]
    )
    assert score_texts(chain, frame, ["zorkwit"])[0].toxic < 0.1


def test_query_scores_every_document(spark, tiny_dir):
    scored = queries.toxicity_scores(spark, tiny_dir).collect()
    assert len(scored) == queries.read_table(spark, tiny_dir, "documents").count()
    assert all(row.rejected == (row.toxic_probability >= 0.5) for row in scored)


def test_fit_logistic_converges():
    rng = np.random.default_rng(0)
    dense = rng.random((200, 6))
    targets = rng.integers(2, size=200)
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), *dense.shape)
    weights = fit_logistic(
        features, targets, np.ones(200, bool), np.ones(6, bool), penalty=0.1
    )
    assert (
        np.abs(dense.T @ (sigmoid(dense @ weights) - targets) + 0.1 * weights).max()
        < 0.2
    )
