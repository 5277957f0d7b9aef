import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from varve.llm.links import propagate_min_labels
from varve.llm.prefix_sums import with_prefix_sums
from varve.llm.tasks import apply_to_texts, map_groups
from varve.llm.words import Words, between_spaces
from varve.session import scoped_settings


@settings(deadline=None)
@given(st.lists(st.text("abAé😀 \n\t　\0", max_size=12), max_size=5))
def test_words_match_str_split_and_hashes_are_position_independent(texts):
    actual = Words(texts, between_spaces())
    expected = [word for text in texts for word in text.lower().split()]
    assert actual.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(
    st.permutations(range(9)), st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)))
)
def test_each_node_gets_min_label_of_its_component(labels, edges):
    expected = list(labels)
    for left, right in edges * len(labels):
        expected[left] = expected[right] = min(expected[left], expected[right])
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    assert propagate_min_labels(np.array(labels), *endpoints).tolist() == expected


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_by_key(batch):
        return dict(
            zip(["key", "size"], np.unique(batch["key"].to_numpy(), return_counts=True))
        )

    keys = spark.range(200).selectExpr("bigint(sqrt(id)) AS key")
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_groups(keys, "key", count_by_key, "key bigint, size bigint")
        assert_rows_equal(actual, keys.groupBy("key").count())


def test_null_and_invalid_utf8_texts_are_sanitized_for_kernels(spark):
    # The bytes are intentionally invalid UTF-8.
    texts = spark.sql("SELECT explode(array(NULL, string(X'61FF62'))) AS text")
    assert_rows_equal(
        texts.select(apply_to_texts(pa.array, "text", "string")), [("",), ("a�b",)]
    )


def test_prefix_sums_carry_across_range_partitions_of_skewed_group(spark):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, id % 7, NULL) AS kind")
    window = "OVER (PARTITION BY kind ORDER BY id ROWS BETWEEN 999 PRECEDING AND 1 PRECEDING)"
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_prefix_sums(
            df, ["id"], {"total": "id", "place": F.lit(1)}, ["kind"]
        )
        assert len(actual.inputFiles()) > 4
    assert_rows_equal(
        actual, df.selectExpr("*", f"nvl(sum(id) {window}, 0)", f"count(*) {window}")
    )
