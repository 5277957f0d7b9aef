from tests.comparing import assert_rows_equal, plan
from varve.operators.audits import (
    count_by_array_length,
    domain_violations,
    key_violations,
    find_orphan_keys,
    uneven_arrays,
)
from varve.operators.conform import conform_to_schema
from varve.operators.dedup import find_duplicate_keys, keep_first, upsert
from varve.operators.profiles import count_quantiles, heavy_hitters, period_range

ROW_SCHEMA = "id int, a string, b int"


def test_keep_first_selects_same_row_regardless_of_input_order(frame):
    rows = [
        (1, None, 0),
        (1, "y", 1),
        (1, "x", None),
        (1, "x", 9),
        (1, "x", 9),
        (None, "z", 5),
    ]
    for ordered in (rows, reversed(rows)):
        assert_rows_equal(
            keep_first(frame(ROW_SCHEMA, ordered), ["id"]),
            [(1, "x", 9), (None, "z", 5)],
        )


def test_keep_first_prefers_explicit_ordering_over_default(frame):
    df = frame(ROW_SCHEMA, [(1, "x", 1), (1, "y", 2)])
    assert_rows_equal(keep_first(df, ["id"], ["b DESC"]), [(1, "y", 2)])


def test_keep_first_partially_deduplicates_before_shuffle(spark):
    query_plan = plan(
        keep_first(spark.range(100).selectExpr("id DIV 50 AS k", "id"), ["k"])
    )
    assert "Partial" in query_plan.partition("Exchange")[2]


def test_upsert_prefers_incoming_rows_without_deduplicating_them(frame):
    existing = frame(ROW_SCHEMA, [(1, "old", 1), (2, "old", 2)])
    incoming = [(2, None, None), (3, "new", 3), (3, "again", 3)]
    assert_rows_equal(
        upsert(existing, frame(ROW_SCHEMA, incoming), ["id"]),
        [(1, "old", 1), *incoming],
    )


def test_find_duplicate_keys_counts_rows_and_distinct_versions(frame):
    rows = [
        (1, None, 1),
        (1, None, 1),
        (2, "a", 1),
        (2, "A", 1),
        (2, "a", 1),
        (3, "a", 1),
    ]
    assert_rows_equal(
        find_duplicate_keys(frame(ROW_SCHEMA, rows), ["id"]), [(1, 2, 1), (2, 3, 2)]
    )


def test_key_audit_finds_null_and_duplicate_keys(frame):
    df = frame(ROW_SCHEMA, [(1, "a", 1), (1, "a", 2), (1, None, 3), (2, "a", 4)])
    expected = [(1, "a", "duplicate_key", 2), (1, None, "null_key", 1)]
    assert_rows_equal(key_violations(df, ["id", "a"]), expected)


def test_domain_audit_requires_exact_match_and_allows_null(frame):
    df = frame("a string", [(value,) for value in ("F", "f", "F ", "", "", None)])
    assert_rows_equal(domain_violations(df, "a", ["F"]), [("f", 1), ("F ", 1), ("", 2)])


def test_finds_orphan_keys_when_parent_has_null_key(frame):
    child = frame("id int", [(1,), (2,), (2,), (None,)])
    assert_rows_equal(
        find_orphan_keys(child, frame("id int", [(1,), (1,), (None,)]), "id"),
        [("2", 2)],
    )


def test_finds_array_length_mismatches_across_rows_and_columns(frame):
    df = frame(
        "id int, a array<int>, b array<int>",
        [(1, [1], [1]), (2, [1], [1, 2]), (3, [1], [1]), (3, [1, 2], [1, 2])],
    )
    assert_rows_equal(uneven_arrays(df, ["id"], ["a", "b"]), [(2, 1, 2), (3, 1, 2)])
    assert_rows_equal(count_by_array_length(df, [], "a"), [(1, 3), (2, 1)])


def test_conform_to_schema_resolves_columns_by_name(frame):
    conformed = conform_to_schema(
        frame(ROW_SCHEMA, [(1, "7", 2)]), {"b": "string", "a": "bigint"}
    )
    assert conformed.dtypes == [("b", "string"), ("a", "bigint")]
    assert_rows_equal(conformed, [("2", 7)])


def test_period_range_skips_nulls(frame):
    assert period_range(frame("id int", [(3,), (None,), (1,)]), "id") == (1, 3)
    assert period_range(frame("id int", [(None,)]), "id") == (None, None)


def test_heavy_hitter_threshold_is_relative_to_total_row_count(frame):
    df = frame(
        ROW_SCHEMA, [(1, "a", 0)] * 7 + [(2, None, 0)] * 6 + [(None, None, 0)] * 87
    )
    assert_rows_equal(
        heavy_hitters(df, ["id", "a"], 0.07), [("id", "1", 7), ("a", "a", 7)]
    )


def test_quantiles_use_nearest_rank(frame):
    df = frame("id int, n int", [(1, n) for n in [1] * 5 + [2] * 4 + [50]])
    quantiles = count_quantiles(df, ["id"], "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    assert_rows_equal(quantiles, [(1, 10, 1, 2, 50, 50)])
