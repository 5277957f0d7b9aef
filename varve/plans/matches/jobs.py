"""Jobs that write the bucketed match tables and run bucketed joins on them."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.plans.matches import model
from varve.session import map_concurrently, scoped_settings
from varve.sources.tables import TableSpec, Warehouse

logger = logging.getLogger(__name__)

# A match with more rows than this is a hot key. The largest go in a separate partition. Any beyond
# the cap stay in their buckets: by then, matches of that size are common enough to spread evenly.
HOT_MATCH_ROWS = 1_000_000
MAX_HOT_MATCHES = 10_000

# Broadcast only size-checked lookups, and let joins on match and player reuse the match buckets.
BUCKET_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def write_bucketed_tables(
    matches: model.Matches, warehouse: Warehouse, buckets: int = model.MATCH_BUCKETS
) -> None:
    """Overwrite the three match tables, each bucketed by match."""
    dfs_by_spec = dict(
        zip(model.MATCH_TABLES, (matches.headers, matches.details, matches.medals_won))
    )
    is_hot = F.col("match_id").isin(_find_hot_matches(matches))
    partition = F.when(is_hot, model.HOT).otherwise(model.ORDINARY)

    def write_table(spec: TableSpec) -> None:
        table = warehouse.table(replace(spec, buckets=buckets))
        table.replace(dfs_by_spec[spec].withColumn("is_hot", partition))

    map_concurrently(warehouse.spark, write_table, dfs_by_spec)


@contextmanager
def joined_matches(
    warehouse: Warehouse, join: Callable[[model.Matches], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the joined match tables; for actions inside the block, only hot matches are shuffled.

    The few hot match headers are broadcast, and their rows are distributed by player. If the tables
    have outgrown their bucket count, all matches are shuffled, as one task per bucket would be slower.
    """
    tables = [warehouse.table(spec) for spec in model.MATCH_TABLES]
    by_bucket = all(table.reads_by_bucket([model.ORDINARY]) for table in tables)
    logger.info(
        "joining matches %s", "by bucket" if by_bucket else "by a shuffle; add buckets"
    )

    def read_partition(partition: int, by_bucket: bool) -> list[DataFrame]:
        return [
            table.read([partition], by_bucket=by_bucket).drop("is_hot")
            for table in tables
        ]

    with scoped_settings(warehouse.spark, BUCKET_JOIN_CONF if by_bucket else {}):
        joined_df = join(model.Matches(*read_partition(model.ORDINARY, by_bucket)))
        if model.HOT in tables[0].partitions():
            logger.info("joining the hot matches by a shuffle")
            headers, *other_dfs = read_partition(model.HOT, by_bucket=False)
            joined_df = joined_df.unionByName(
                join(model.Matches(F.broadcast(headers), *other_dfs))
            )
        yield joined_df


def load_lines_with_awards(warehouse: Warehouse) -> None:
    """Join the three match tables and write the result."""
    with joined_matches(warehouse, model.Matches.lines_with_awards) as joined_df:
        warehouse.table(model.LINES_WITH_AWARDS).replace(joined_df)


def load_winners(medals: DataFrame, maps: DataFrame, warehouse: Warehouse) -> None:
    """Compute the winners of the four rankings from the match tables and write the result."""
    with joined_matches(
        warehouse, partial(model.lines_with_sprees, medals=medals)
    ) as joined_df:
        warehouse.table(model.WINNERS).replace(model.compute_winners(joined_df, maps))


def _find_hot_matches(matches: model.Matches) -> list[str]:
    match_ids = matches.details.select("match_id").union(
        matches.medals_won.select("match_id")
    )
    hot_matches = (
        match_ids.groupBy("match_id").count().filter(f"count > {HOT_MATCH_ROWS}")
    )
    return [
        row.match_id
        for row in hot_matches.orderBy(F.desc("count"), "match_id").take(
            MAX_HOT_MATCHES
        )
    ]
