"""Run streaming jobs that write each micro-batch to warehouse tables exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.sources.receipts import Metadata
from varve.sources.tables import Partition, Table, TableSpec, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent write operations.

    Spark redelivers the last batch after a failure. Each write commits the batch ID with the
    data, and is skipped if the table has already recorded that ID. Data that this run replaced in
    an earlier batch is cleaned up, so readers have a grace period of one batch to finish with it.
    """

    stream: str
    number: int
    rows: DataFrame

    def append(
        self, table: Table, df: DataFrame, metadata: Metadata | None = None
    ) -> None:
        """Idempotently append rows to a table."""
        self._once(table, partial(table.append, df), metadata)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        shards: Collection[int],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Idempotently overwrite a table's shards in the given partitions (all by default)."""
        self._once(table, partial(table.replace, df, partitions, shards=shards))

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Idempotently merge incremental updates into the existing rows by key."""
        self._once(table, partial(table.upsert, updates_df))

    def _once(
        self, table: Table, write: Callable[..., None], metadata: Metadata | None = None
    ) -> None:
        if self._is_new_to(table):
            table.remove_own_unused_loads()
            write(notes={**(metadata or {}), self._note: self.number})

    @property
    def _note(self) -> str:
        return f"{self.stream}_batch"

    def _is_new_to(self, table: Table) -> bool:
        last_batch_id = table.notes().get(self._note, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.spec.name} holds batch {last_batch_id} of {self.stream}, which is only at "
                f"{self.number}; its saved progress was lost"
            )
        return last_batch_id < self.number


class StreamJob(ABC):
    """A streaming job that writes to warehouse tables and checkpoints beside them by job name."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def table(self, spec: TableSpec) -> Table:
        """Open one of the job's tables, resharding it if its current size requires."""
        table = self.warehouse.table(spec)
        if spec.shard_by:
            table.fit_shards()
        return table

    def resume(self) -> None:
        """Reconcile the tables with the job's configuration before reading new input."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream. Only filters and projections applied here push down to the scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query from its checkpoint.

        Trigger at the ``every`` interval if given; otherwise process all available input and stop.
        """
        self.resume()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.apply(MicroBatch(self.name, batch_id, df))
            )
            .option(
                "checkpointLocation",
                (self.warehouse.folder / "_progress" / self.name).path,
            )
            .trigger(**trigger)
            .start()
        )


def run(
    stream_df: DataFrame, jobs: Sequence[StreamJob], every: str | None = None
) -> None:
    """Run jobs concurrently until they terminate, stopping all of them if one fails.

    See ``StreamJob.start`` for trigger behavior.
    """
    queries: list[StreamingQuery] = []
    try:
        queries.extend(job.start(stream_df, every) for job in jobs)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
