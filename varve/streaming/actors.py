"""Streaming job that maintains the actors' SCD Type 2 history from film credits."""

from varve.plans.actors import model
from varve.sources.raw import SCHEMAS
from varve.sources.scratch import materialized
from varve.sources.tables import TableSpec, Warehouse
from varve.streaming.runner import MicroBatch, StreamJob

RECEIVED_CREDITS = TableSpec(
    "received_credits", SCHEMAS["actor_films"], shard_by=("actorid",)
)


class ActorHistoryJob(StreamJob):
    """Rebuild the history of the actors in each batch from all credits received for them.

    A credit for any year can split, merge or extend validity intervals, so all of an actor's rows
    are replaced. Only the shards containing those actors are read and rewritten.
    """

    name = "actor_history"

    def __init__(self, warehouse: Warehouse, year: int):
        super().__init__(warehouse)
        self.year = year

    def resume(self) -> None:
        """Rebuild the ``year`` partition from all received credits if the target year changed."""
        credits_table, history_table = map(
            self.table, (RECEIVED_CREDITS, model.ACTORS_HISTORY)
        )
        metadata = {"streamed_year": self.year}
        if not credits_table.partitions():
            history_table.note(metadata)
        elif history_table.notes().get("streamed_year") != self.year:
            history_table.replace(
                model.history(credits_table.read(), self.year), [self.year], metadata
            )

    def apply(self, batch: MicroBatch) -> None:
        credits_table, history_table = map(
            self.table, (RECEIVED_CREDITS, model.ACTORS_HISTORY)
        )
        batch.append(credits_table, batch.rows)
        with materialized(batch.rows.select("actorid").distinct()) as actors_df:
            credits_df = credits_table.read(shards=credits_table.shards_of(actors_df))
            shards = history_table.shards_of(actors_df)
            existing_df = history_table.read([self.year], shards)
            rebuilt_df = model.rebuild_actor_history(
                existing_df, credits_df, actors_df, self.year
            )
            batch.replace(history_table, rebuilt_df, shards, [self.year])
