"""Toxicity scoring with a chain of linear classifiers, each using earlier scores as features.

See Read et al., "Classifier Chains for Multi-label Classification" (2011). Each classifier is
trained on its predecessors' out-of-fold probabilities, whose errors resemble those on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from varve.llm.tasks import Columns, apply_to_texts, map_texts
from varve.llm.words import Words, all_characters, between_spaces
from varve.sources.scratch import materialized

# Word prefixes of these lengths are features alongside the full word, to cover inflections.
STEM_LENGTHS = (4, 5, 7)

# Feature counts in longer texts are normalized to this many words, so that a single word cannot
# flag a long document as toxic.
TYPICAL_WORDS = 400

# Classifiers only use features whose G statistic exceeds this threshold (p is about 0.0001).
MIN_EVIDENCE = 15.0

_FEATURE_BITS = 40


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain.

    Each entry in ``links`` holds one classifier's weights for the ``vocabulary``, the intercept and
    the scores of the preceding categories.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[np.ndarray, ...]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for each full text, without a shuffle.

        Texts that are null or contain no words score 0 in every category. Very long texts are
        scored by feature density. Scores depend only on the text column.
        """
        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return apply_to_texts(self._predict, text, f"struct<{fields}>")

    def _predict(self, texts: list[str]) -> pa.StructArray:
        words = Words(texts, _char_class_table())
        matrix = _build_feature_matrix(words, self.vocabulary).with_column(
            np.ones(len(texts))
        )
        scores = []
        for weights in self.links:
            scores.append(sigmoid(matrix.times(weights)))
            matrix = matrix.with_column(scores[-1])
        has_words = words.counts > 0
        return pa.StructArray.from_arrays(
            [score * has_words for score in scores], self.categories
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_features: int = 4096,
    folds: int = 5,
    penalty: float = 0.1,
) -> ToxicityChain:
    """Train a classifier chain on ``categories`` (0/1 columns of ``labels``) in the given order.

    Up to ``max_rows`` labelled documents are sampled by a hash of ``doc_id``. Spark counts their
    features and selects the top ``max_features``; only that sparse matrix is collected. Each fold's
    model selects its features using G statistics that exclude its held-out rows.

    A null label excludes a document from that category only. Duplicate ids resolve to the maximum
    label and the minimum text. A category without examples is never predicted.
    """
    with materialized(
        _sample_labelled_docs(docs, labels, categories, max_rows, folds)
    ) as sample:
        feature_stats = _select_features(sample, len(categories), folds, max_features)
        vocabulary = feature_stats["feature"].to_numpy()
        matrix, targets, fold = _collect_training_data(
            sample, vocabulary, len(categories)
        )

    chain_weights = []
    for category_idx, y in enumerate(targets.T):
        out_of_fold = np.zeros(len(y))
        # The last index matches no fold, so the final model is fitted with nothing held out.
        for held_out in range(folds + 1):
            g_stats = feature_stats[f"g_{category_idx}_{held_out}"].to_numpy()
            feature_mask = np.append(
                g_stats > MIN_EVIDENCE, np.ones(1 + category_idx, bool)
            )
            weights = fit_logistic(
                matrix, y, (y >= 0) & (fold != held_out), feature_mask, penalty
            )
            out_of_fold[fold == held_out] = sigmoid(matrix.times(weights))[
                fold == held_out
            ]
        chain_weights.append(weights)
        matrix = matrix.with_column(out_of_fold)
    return ToxicityChain(tuple(categories), vocabulary, tuple(chain_weights))


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    folds: int,
) -> DataFrame:
    """Sample texts with their ``fold`` and their labels in ``marks`` (1, 0, or -1 for unknown)."""
    max_labels = (
        F.max((F.col(name).cast("int") > 0).cast("int")) for name in categories
    )
    label_array = F.array(
        *(F.coalesce(label, F.lit(-1)) for label in max_labels)
    ).alias("marks")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(label_array)
        .filter("array_max(marks) >= 0")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "marks").agg(F.expr("min(text) AS text"))
    return deduplicated.selectExpr("*", f"pmod(hash(doc_id), {folds}) AS fold")


def _select_features(
    sample: DataFrame, num_categories: int, folds: int, limit: int
) -> pa.Table:
    """Select the top features, with a G statistic per model in ``g_<category>_<held-out fold>``."""
    label_exprs = {
        f"{category_idx}_{held_out}": f"fold != {held_out} AND marks[{category_idx}]"
        for category_idx in range(num_categories)
        for held_out in range(folds + 1)
    }
    count_exprs = [
        F.expr(f"count_if({label_expr} = {value}) AS n{value}_{fit}")
        for fit, label_expr in label_exprs.items()
        for value in (0, 1)
    ]
    totals = sample.agg(*count_exprs).first()
    g_stats = {
        f"g_{fit}": _g_statistic(
            f"n1_{fit}", f"n0_{fit}", totals[f"n1_{fit}"], totals[f"n0_{fit}"]
        )
        for fit in label_exprs
    }
    features = map_texts(
        sample, _features_present, "feature bigint, marks array<int>, fold int"
    )
    scored = features.groupBy("feature").agg(*count_exprs).withColumns(g_stats)
    best_scores = scored.select("feature", *g_stats, F.greatest(*g_stats).alias("best"))
    significant = best_scores.filter(f"best > {MIN_EVIDENCE}")
    return (
        significant.orderBy(F.desc("best"), "feature")
        .limit(limit)
        .toArrow()
        .sort_by("feature")
    )


def _g_statistic(pos_col: str, neg_col: str, total_pos: int, total_neg: int) -> Column:
    """Compute a feature's G statistic, or 0 unless it is more frequent in the positive class."""

    def entropy(ones: str | int, zeros: str | int) -> str:
        terms = (
            f"({n}) * ln(greatest({n}, 1))" for n in (f"{ones} + {zeros}", ones, zeros)
        )
        return f"({' - '.join(terms)})"

    absent_entropy = entropy(f"{total_pos} - {pos_col}", f"{total_neg} - {neg_col}")
    gain = f"{entropy(total_pos, total_neg)} - {entropy(pos_col, neg_col)} - {absent_entropy}"
    return F.expr(
        f"if({pos_col} * {total_neg} > {neg_col} * {total_pos}, 2 * ({gain}), 0)"
    )


def _collect_training_data(
    sample: DataFrame, vocabulary: np.ndarray, num_categories: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix (with a trailing intercept column), the labels and the folds."""
    labelled = sample.drop("text").toArrow().sort_by("doc_id")
    kernel = partial(_matrix_entries, vocabulary=vocabulary)
    entries = map_texts(
        sample, kernel, "doc_id bigint, column int, value float"
    ).toArrow()
    entries = entries.sort_by([("doc_id", "ascending"), ("column", "ascending")])
    doc_id, column, value = (values.to_numpy() for values in entries.columns)
    row = np.searchsorted(labelled["doc_id"].to_numpy(), doc_id)
    matrix = SparseMatrix(row, column, value, len(labelled), len(vocabulary))
    targets = np.array(labelled["marks"].to_pylist()).reshape(-1, num_categories)
    return (
        matrix.with_column(np.ones(len(labelled))),
        targets,
        labelled["fold"].to_numpy(),
    )


def _features_present(sample: pa.RecordBatch) -> Columns:
    text_idx, feature, _ = _count_features(
        Words(sample["text"].to_pylist(), _char_class_table())
    )
    return {
        "feature": feature,
        **{name: sample[name].take(text_idx) for name in ("marks", "fold")},
    }


def _matrix_entries(sample: pa.RecordBatch, vocabulary: np.ndarray) -> Columns:
    coo = _build_feature_matrix(
        Words(sample["text"].to_pylist(), _char_class_table()), vocabulary
    )
    return {
        "doc_id": sample["doc_id"].take(coo.row),
        "column": coo.column,
        "value": coo.value,
    }


def _build_feature_matrix(words: Words, vocabulary: np.ndarray) -> SparseMatrix:
    text_idx, feature, count = _count_features(words, vocabulary)
    value = np.log1p(
        count * TYPICAL_WORDS / np.maximum(words.counts[text_idx], TYPICAL_WORDS)
    )
    column = np.searchsorted(vocabulary, feature)
    return SparseMatrix(text_idx, column, value, len(words.counts), len(vocabulary))


def _count_features(
    words: Words, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed words and prefixes in each text, restricted to ``vocabulary`` if given.

    Returns parallel arrays of text indices, features and counts.
    """
    hashes = [words.hashes]
    text_indices = [words.text_of]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(words.ends - words.starts >= length)
        starts = words.starts[long_enough]
        hashes.append(~words.characters.of(starts, starts + length))
        text_indices.append(words.text_of[long_enough])
    feature = (np.concatenate(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)
    entries = np.concatenate(text_indices) << _FEATURE_BITS | feature
    if vocabulary is not None:
        entries = entries[
            pc.is_in(feature, pa.array(vocabulary)).to_numpy(zero_copy_only=False)
        ]
    entries, counts = np.unique(entries, return_counts=True)
    return entries >> _FEATURE_BITS, entries % 2**_FEATURE_BITS, counts


@cache
def _char_class_table() -> np.ndarray:
    """Return character classes for word splitting: 0 for whitespace, 2 for alphanumeric, else 1."""
    return np.where(np.strings.isalnum(all_characters()), 2, between_spaces()).astype(
        np.uint8
    )
