import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, plan
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from varve.llm import queries, sql
from varve.llm.mixing import Mixture

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def reference_source_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in shares if shares[name] > 2 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_on_target(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_source_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.copies <= 2
        assert row.target == pytest.approx(targets[row.source])
    for name, target in targets.items():
        assert (
            abs(sampled_sizes[name] - target)
            <= max(r.size for r in rows if r.source == name) / 2 + 1e-6
        )


def test_sample_data_meets_source_targets(spark, tiny_dir):
    mixed = queries.source_mix(spark, tiny_dir)
    rows = mixed.collect()
    assert_rows_equal(
        [row[:3] for row in rows], run_corpus_sql(tiny_dir, sql.SOURCE_WORDS)
    )
    assert_on_target(rows)
    assert all(
        row.taken == row.size * row.copies for row in rows
    ) and "Python" not in plan(mixed)


def test_edge_case_sources_meet_targets_and_apply_matches_plan(frame):
    rng = random.Random(0)
    sources = ["hot"] * 9 + ["Z", "", "é", "￿", "😀", None]
    rows = [(n, rng.choice(sources), "w\x0b" * rng.randint(0, 60)) for n in range(500)]
    rows += [
        (500, "mute", None),
        (None, "Z", "a b"),
        (501, "book", "w " * 50_000),
        rows[0],
    ]
    docs = with_conflicting_columns(frame(SOURCE_DOCUMENT_SCHEMA, rows))

    planned = queries.build_source_mixture().plan(docs).collect()
    mixed = queries.build_source_mixture().apply(docs.repartition(5))

    assert len(planned) == len(rows) and mixed.dtypes == docs.dtypes
    assert_on_target(planned)
    assert_rows_equal(
        mixed.select("doc_id"), [row[:1] for row in planned for _ in range(row.copies)]
    )


def test_sampling_rates_match_unequal_inclusion_probabilities(frame):
    rows = [(n, "ab"[n % 10 == 0], "w " * (5, 400)[n % 3 == 0]) for n in range(9000)]
    mixture = Mixture(F.when(F.col("source") == "a", 1), volume=1.25)
    planned = mixture.plan(frame(SOURCE_DOCUMENT_SCHEMA, rows)).collect()
    assert {(row.source, row.copies) for row in planned} == {
        ("a", 1),
        ("a", 2),
        ("b", 0),
    }
    short_docs, long_docs = (
        [row for row in planned if row[1:3] == ("a", size)] for size in (5, 400)
    )
    assert short_docs[0].inclusion + 0.1 < long_docs[0].inclusion
    for group in (short_docs, long_docs):
        sampling_rate = np.mean([row.copies - 1 for row in group])
        assert sampling_rate == pytest.approx(group[0].inclusion, abs=0.03)
