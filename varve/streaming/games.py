"""Streaming job that maintains the game fact table from box score lines."""

from functools import partial

from pyspark.sql import DataFrame

from varve.operators.dedup import keep_first
from varve.operators.joins import null_safe_semi_join, null_safe_anti_join
from varve.plans.games import model
from varve.session import run_concurrently
from varve.sources.raw import SCHEMAS
from varve.sources.scratch import materialized
from varve.sources.tables import TableSpec, Warehouse
from varve.streaming.runner import MicroBatch, StreamJob

# Lines with the same fact key have the same date, so they share a shard regardless of season.
RECEIVED_LINES = TableSpec(
    name="received_game_lines",
    schema={**SCHEMAS["games"], **SCHEMAS["game_details"]},
    shard_by=("game_date_est",),
)


class GameFactsJob(StreamJob):
    """Recompute the fact for each key in a batch from all lines received for that key.

    A correction can therefore replace a fact, and a second game with the same key moves it to
    quarantine. Only the shards for the batch's game dates are read and rewritten.
    """

    name = "game_facts"

    def __init__(self, warehouse: Warehouse, games: DataFrame):
        super().__init__(warehouse)
        self.games = games

    def apply(self, batch: MicroBatch) -> None:
        lines_table = self.table(RECEIVED_LINES)
        # Materializing gives Spark size statistics, so it can broadcast a small batch's keys.
        with materialized(
            model.join_game_headers(batch.rows, self.games)
        ) as incoming_df:
            existing_df = lines_table.read(shards=lines_table.shards_of(incoming_df))
            affected_df = null_safe_semi_join(
                existing_df, incoming_df, model.DATED_KEY
            ).unionByName(incoming_df)
            deduplicated_df = keep_first(affected_df, model.LINE_KEY)
            with materialized(
                model.build_candidate_facts(deduplicated_df)
            ) as candidates_df:
                replace_by_key = partial(self._swap_keys, batch, candidates_df)
                run_concurrently(
                    self.warehouse.spark,
                    lambda: batch.append(lines_table, incoming_df),
                    lambda: replace_by_key(
                        model.GAME_FACTS, model.filter_valid_facts(candidates_df)
                    ),
                    lambda: replace_by_key(
                        model.REJECTED_FACTS, model.rejected(candidates_df)
                    ),
                )

    def _swap_keys(
        self, batch: MicroBatch, keys_df: DataFrame, spec: TableSpec, df: DataFrame
    ) -> None:
        """Replace the table's rows for the given fact keys with ``df``."""
        table = self.table(spec)
        shards = table.shards_of(keys_df)
        unchanged_df = null_safe_anti_join(
            table.read(shards=shards), keys_df, model.FACT_KEY
        )
        batch.replace(
            table, unchanged_df.unionByName(df.selectExpr(*spec.schema)), shards
        )
