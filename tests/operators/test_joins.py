from tests.comparing import assert_rows_equal, plan
from varve.operators import joins
from varve.session import scoped_settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds so that a few thousand rows on one key count as skew.
TINY_PARTITIONS = {
    **NO_AUTOMATIC_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) v"
    )
    lookup = spark.range(60_000).selectExpr("id + 0 AS k").groupBy("k").count()
    with scoped_settings(spark, TINY_PARTITIONS):
        joined = joins.join_lookup(df, lookup, ["k"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan(joined)


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df = spark.range(10)
    with scoped_settings(spark, NO_AUTOMATIC_BROADCAST):
        small_join = joins.join_small_lookup(df, spark.range(5), ["id"])
        large_join = joins.join_small_lookup(
            df, spark.range(joins.BROADCAST_ROWS + 1), ["id"]
        )
        assert "BroadcastHashJoin" in plan(small_join)
        assert "Broadcast" not in plan(large_join)
        assert (small_join.count(), large_join.count()) == (5, 10)


def test_fits_broadcast_enforces_byte_limit_on_wide_rows(spark):
    wide_df = spark.range(3).selectExpr("id", "repeat('x', 1000) AS text")
    assert joins.fits_broadcast(wide_df, max_bytes=4000)
    assert not joins.fits_broadcast(wide_df, max_bytes=3000)


def test_null_safe_joins_treat_nulls_as_equal(frame):
    left = frame("a int, b int", [(1, None), (1, 2), (None, None)])
    right = frame("a int, b int", [(1, None), (1, None)])
    assert_rows_equal(joins.null_safe_semi_join(left, right, ["a", "b"]), [(1, None)])
    assert_rows_equal(
        joins.null_safe_anti_join(left, right, ["a", "b"]), [(1, 2), (None, None)]
    )
