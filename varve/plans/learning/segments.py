"""User segmentation by k-means clustering of 32-day activity patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmaps import BITMAP_DAYS, to_bit_vector
from varve.session import cached
from varve.sources.tables import TableSpec

NUM_SEGMENTS = 8

SEGMENT_PROFILES = TableSpec(
    name="user_segment_profiles",
    schema={
        "segment": "int",
        "users": "bigint",
        "mean_pattern": "array<double>",
        "date": "date",
    },
    key=("segment", "date"),
    partition_by="date",
)


def assign_segments(
    users: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Cluster users on ``datelist_int`` and add a ``segment`` column; the input is scanned twice.

    Each distinct pattern is clustered once, weighted by its user count.
    """
    with cached(_with_features(users.groupBy("datelist_int").count())) as patterns:
        if (num_patterns := patterns.count()) < 2:
            return users.selectExpr("*", "0 AS segment")
        kmeans = KMeans(
            k=min(num_segments, num_patterns),
            # Each initialisation step may add only one centroid, and the fit fails with too few.
            initSteps=num_segments,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
        )
        return kmeans.fit(patterns).transform(_with_features(users)).drop("features")


def build_segment_profiles(segmented_users: DataFrame) -> DataFrame:
    """Compute each segment's user count and ``mean_pattern``, the fraction active N days ago."""
    active_rates_sql = ", ".join(
        f"avg(pattern[{days_ago}])" for days_ago in range(BITMAP_DAYS)
    )
    return (
        segmented_users.withColumn("pattern", to_bit_vector("datelist_int"))
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS users"),
            F.expr(f"array({active_rates_sql}) AS mean_pattern"),
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(to_bit_vector("datelist_int")))
