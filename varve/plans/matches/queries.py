"""Match jobs and reports, each run end to end from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from varve.plans.matches import jobs, model
from varve.sources.layouts import compare_sort_layouts
from varve.sources.raw import read_source
from varve.sources.scratch import create_scratch_folder
from varve.sources.tables import Warehouse

# Two sort orders on high-cardinality columns, and three on low-cardinality columns.
SORT_LAYOUTS = (
    ("match_id",),
    ("player_id",),
    ("playlist_id",),
    ("map_id",),
    ("playlist_id", "map_id"),
)


def match_bucketed_join(
    spark: SparkSession,
    source_dir: str,
    *,
    buckets: int = model.MATCH_BUCKETS,
    table_dir: str | None = None,
) -> DataFrame:
    """Write the three match fact tables bucketed by match ID, and return their joined rows."""
    warehouse = Warehouse(spark, table_dir)
    jobs.write_bucketed_tables(_read_matches(spark, source_dir), warehouse, buckets)
    jobs.load_lines_with_awards(warehouse)
    return warehouse.table(model.LINES_WITH_AWARDS).read()


def match_analytics_report(
    spark: SparkSession,
    source_dir: str,
    *,
    buckets: int = model.MATCH_BUCKETS,
    table_dir: str | None = None,
) -> DataFrame:
    """Name the best player, the most played playlist and map, and the top Killing Spree map."""
    warehouse = Warehouse(spark, table_dir)
    jobs.write_bucketed_tables(_read_matches(spark, source_dir), warehouse, buckets)
    jobs.load_winners(*_read_medals_and_maps(spark, source_dir), warehouse)
    return warehouse.table(model.WINNERS).read()


def match_sort_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the players' match totals in several sort orders, and report the smallest output."""
    aggs = [
        "coalesce(sum(kills), 0) AS total_kills",
        "coalesce(sum(medals), 0) AS total_medals",
    ]
    line_totals = _read_matches(spark, source_dir).line_totals()
    return compare_sort_layouts(
        line_totals, SORT_LAYOUTS, create_scratch_folder(spark), aggs
    )


def medal_awards_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich every medal award with its medal name and map name."""
    return model.enrich_awards(
        _read_matches(spark, source_dir), *_read_medals_and_maps(spark, source_dir)
    )


def match_player_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's match count, mean kills, medal counts and most played map."""
    return model.build_player_profiles(_read_matches(spark, source_dir))


def playlist_map_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate match, player, kill and medal counts by playlist and map."""
    maps = read_source(spark, source_dir, "maps")
    return model.aggregate_playlist_map_totals(_read_matches(spark, source_dir), maps)


def top_map_per_medal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the map on which each medal is awarded most often."""
    matches = _read_matches(spark, source_dir)
    return model.find_top_maps_by_medal(
        matches, *_read_medals_and_maps(spark, source_dir)
    )


def _read_matches(spark: SparkSession, source_dir: str) -> model.Matches:
    tables = (read_source(spark, source_dir, spec.name) for spec in model.MATCH_TABLES)
    return model.Matches(*tables)


def _read_medals_and_maps(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "medals"), read_source(
        spark, source_dir, "maps"
    )
