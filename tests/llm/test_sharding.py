import random
from collections import Counter
from itertools import groupby
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, plan
from tests.llm.corpus import DOCUMENT_SCHEMA, run_corpus_sql, with_conflicting_columns
from varve.llm import queries, sql
from varve.llm.sharding import assign_shards, write_shards


def assert_balanced(rows, shards):
    target_size = sum(row.size for row in rows) / shards
    max_row_size = max(row.size for row in rows)
    assert {row.shard for row in rows} <= set(range(shards))
    for shard in range(shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_row_size


def test_shards_are_contiguous_and_balanced_by_size(frame):
    rng = random.Random(0)
    docs = [(n, "é" * rng.randint(0, 99)) for n in range(300)] + [
        (300, None),
        (7, ""),
        (7, ""),
    ]
    sharded = assign_shards(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, docs)).repartition(4), 7
    )
    rows = sharded.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == sorted(doc_id for doc_id, _ in docs)
    total_size = sum(2 * len(text or "") + 1 for _, text in docs)
    offset = 0
    for row in rows:
        assert row.shard == (2 * offset + row.size) * 7 // (2 * total_size)
        offset += row.size
    assert_balanced(rows, 7)
    assert "Python" not in plan(sharded)


def test_keeps_small_groups_intact_and_splits_skewed_group(frame):
    texts = (
        [f"{n:09}" for n in range(40) for _ in range(9)] + ["hot"] * 900 + ["x" * 99]
    )
    docs = frame(DOCUMENT_SCHEMA, enumerate(random.Random(1).sample(texts, len(texts))))
    rows = assign_shards(docs, 11, F.xxhash64("text"), [F.col("text")]).collect()
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text for text, shards in shard_counts.items() if shards > 1] == ["hot"]
    assert_balanced(rows, 11)


def test_sample_data_shards_are_balanced_with_correct_sizes_and_checksums(
    spark, tiny_dir
):
    rows = queries.document_shards(spark, tiny_dir).collect()
    texts = dict(run_corpus_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    assert_rows_equal(
        [(row.doc_id, row.size) for row in rows],
        run_corpus_sql(tiny_dir, sql.DOCUMENT_BYTES),
    )
    assert all(row.text_crc32 == crc32(texts[row.doc_id].encode()) for row in rows)
    assert_balanced(rows, queries.SHARDS)


def test_write_shards_writes_each_row_exactly_once(spark, frame, tmp_path):
    docs = [
        (None, None),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "x" * 10**6),
        (3, ""),
        (4, "last"),
    ]
    write_shards(frame(DOCUMENT_SCHEMA, docs), str(tmp_path / "shards"), 8)
    rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert_rows_equal([(row.doc_id, row.text) for row in rows], docs)
    slots = [
        [row.slot for row in shard_rows]
        for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    assert slots == [[0, 1, 2, 3], [0], [0, 1]]


def test_empty_input_returns_no_rows_and_zero_shards_is_rejected(frame):
    assert assign_shards(frame(DOCUMENT_SCHEMA, []), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(frame(DOCUMENT_SCHEMA, []), 0)
