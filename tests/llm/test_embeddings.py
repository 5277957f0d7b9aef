import math

import numpy as np

from tests.comparing import assert_rows_equal
from tests.llm.corpus import brute_force_clusters, with_conflicting_columns
from varve.llm import queries
from varve.llm.embeddings import EmbeddingDedup

EMBEDDING_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def is_linked(one, other):
    (label, left), (other_label, right) = one, other
    if (
        label is None
        or label != other_label
        or not left
        or not right
        or len(left) != len(right)
    ):
        return False
    if not all(value is not None and math.isfinite(value) for value in left + right):
        return False
    norms = math.hypot(*left), math.hypot(*right)
    return all(norms) and np.divide(left, norms[0]) @ np.divide(right, norms[1]) >= 0.93


def test_dense_clusters_chains_and_edge_cases_match_brute_force(frame):
    rng = np.random.default_rng(1)
    centroid = rng.standard_normal(16)
    base = [1.0, 2.0, 3.0]
    vectors = [
        *(
            (n % 2, centroid + rng.normal(0, 0.05 + n % 5 * 0.06, 16))
            for n in range(160)
        ),
        *((0, rng.standard_normal(16)) for _ in range(100)),
        *((2, np.array([math.cos(n / 4), math.sin(n / 4)])) for n in range(12)),
        *[(0, centroid)] * 4,
    ]
    edge_cases = [
        *((3, vector) for vector in (base, [1e200, 2e200, 3e200], [*base, 0.0])),
        *[
            (None, base),
            (3, None),
            (3, []),
            (3, [0.0, -0.0, 0.0]),
            (3, [1.0, None, 3.0]),
        ]
        * 2,
        *[(3, [1.0, math.nan, 3.0]), (3, [math.inf, 2.0, 3.0])] * 2,
    ]
    rows = list(
        enumerate(
            [*((label, vector.tolist()) for label, vector in vectors), *edge_cases]
        )
    )
    rows += [rows[7], (None, (3, base))]
    embeddings = with_conflicting_columns(
        frame(EMBEDDING_SCHEMA, [(vec_id, *rest) for vec_id, rest in rows])
    )

    actual = EmbeddingDedup(recall=1 - 1e-9, block_vectors=8).components(embeddings)

    expected = brute_force_clusters(rows, is_linked)
    assert_rows_equal(
        actual,
        [
            (vec_id, n_links, cluster_id, vec_id == cluster_id)
            for vec_id, cluster_id, n_links in expected
        ],
    )


def test_links_pairs_just_above_threshold_but_not_just_below(frame):
    rng, rows = np.random.default_rng(2), []
    for pair in range(2000):
        cosine = 0.93 + (1e-9 if pair % 2 else -1e-9)
        first, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, 0, first.tolist()), (2 * pair + 1, 0, second.tolist())]
    linked = (
        EmbeddingDedup()
        .components(frame(EMBEDDING_SCHEMA, rows))
        .filter("n_links > 0")
        .collect()
    )
    assert all(row.vec_id // 2 % 2 and row.n_links == 1 for row in linked)
    assert len(linked) >= 0.97 * 2000


def test_keeps_unrelated_vectors_in_sample_data(spark, tiny_dir):
    vectors = queries.read_table(spark, tiny_dir, "embeddings")
    expected = vectors.selectExpr("vec_id", "0", "vec_id", "true")
    assert_rows_equal(queries.embedding_duplicates(spark, tiny_dir), expected)


def test_empty_input_returns_no_rows(frame):
    assert EmbeddingDedup().components(frame(EMBEDDING_SCHEMA, [])).isEmpty()
