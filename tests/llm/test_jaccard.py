import random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    run_corpus_sql,
    brute_force_clusters,
    generate_text,
    with_conflicting_columns,
    words,
)
from varve.llm import links, queries, sql
from varve.llm.jaccard import JaccardJoin


def shingle_set(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def expected_clusters(docs):
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in docs]
    return brute_force_clusters(
        shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )


def make_near_duplicate(original, seed, edits):
    edited_words = list(original)
    for index in random.Random(seed).sample(range(len(edited_words)), edits):
        edited_words[index] = f"edit{seed}"
    return " ".join(edited_words)


def test_sample_data_matches_reference_sql(spark, tiny_dir):
    assert_rows_equal(
        queries.similar_documents(spark, tiny_dir),
        run_corpus_sql(tiny_dir, sql.SIMILARITY_CLASSES),
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(frame):
    original = words("crowd", 200)
    chain = words("chain", 400)
    template = generate_text("template", 40)
    long_doc = words("book", 60_000)
    boundary_doc = words("edge", 55)
    texts = [
        *(
            make_near_duplicate(original, seed, edits=1 + seed % 4)
            for seed in range(60)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 7)),
        *(f"{template} {generate_text(seed, 50)}" for seed in range(60)),
        *[" ".join(original)] * 5,
        *(" ".join(boundary_doc[:length]) for length in (44, 54, 55)),
        *(
            " ".join(long_doc),
            make_near_duplicate(long_doc, 1, 50),
            " ".join(long_doc[:30_000]),
        ),
        *(None, None, "", " \n", "Two words", "two\tWORDS", "two other words"),
    ]
    docs = [*enumerate(texts), (0, texts[0]), (1, generate_text("twin", 30))]
    docs += [(None, texts[2]), (None, generate_text("nameless", 30))]
    join = JaccardJoin(small_bucket=4, task_bucket=12, block_documents=8)
    assert_rows_equal(
        join.classes(with_conflicting_columns(frame(DOCUMENT_SCHEMA, docs))),
        expected_clusters(docs),
    )


def test_pairs_at_threshold_meet_target_recall(frame):
    pairs = [
        (generate_text(seed, 54), " ".join(words(seed, 54)[:44]))
        for seed in range(1000)
    ]
    docs = frame(DOCUMENT_SCHEMA, enumerate(text for pair in pairs for text in pair))
    actual = JaccardJoin().classes(docs).collect()
    assert all(row.class_id in (row.doc_id, row.doc_id // 2 * 2) for row in actual)
    assert sum(row.n_links for row in actual) >= JaccardJoin.recall * len(actual)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    frame, monkeypatch
):
    compared_row_counts = []
    original_map_groups = links.map_groups

    def spy_map_groups(tiles, *args):
        compared_row_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(links, "map_groups", spy_map_groups)
    original = words("original", 150)
    docs = frame(
        DOCUMENT_SCHEMA,
        [(seed, make_near_duplicate(original, seed, 1)) for seed in range(6000)],
    )
    assert_rows_equal(
        JaccardJoin().classes(docs), [(doc_id, 0, 5999) for doc_id in range(6000)]
    )
    assert compared_row_counts == [0]


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        JaccardJoin(recall=1)
