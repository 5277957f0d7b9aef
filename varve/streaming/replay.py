"""Backfill tables by replaying a static source through their streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.sources.raw import BATCH_BYTES, read_source, get_source_bytes, stream_source
from varve.streaming.runner import StreamJob, run

MIN_REPLAY_CHUNKS = 3


def replay(
    source_dir: str,
    source: str,
    jobs: Sequence[StreamJob],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay a source's rows, unchanged, through the jobs in chunks of about half a batch.

    All jobs must share one warehouse. They stop after each chunk and resume from their
    checkpoints for the next. Rerunning a replay processes only the pending chunks.
    """
    warehouse = jobs[0].warehouse
    replay_dir = warehouse.folder / "_replay" / source
    pending_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    if not pending_dir.exists():
        source_df = read_source(warehouse.spark, source_dir, source)
        chunks_needed = (
            2 * get_source_bytes(warehouse.spark, source_dir, source) // batch_bytes + 1
        )
        num_chunks = max(chunks_needed, MIN_REPLAY_CHUNKS)
        staging_dir = replay_dir.new_subfolder("draft-")
        chunked_df = source_df.withColumn(
            "delivery", _assign_replay_chunk(source_df, num_chunks)
        )
        chunked_df.write.partitionBy("delivery").parquet(staging_dir.path)
        staging_dir.move_to(pending_dir)

    input_dir.create()
    stream_df = stream_source(warehouse.spark, input_dir.path, source, batch_bytes)
    if input_dir.names():
        run(stream_df, jobs)
    for chunk_name in (
        name for name in pending_dir.names() if name.startswith("delivery=")
    ):
        (pending_dir / chunk_name).move_to(input_dir / chunk_name)
        run(stream_df, jobs)


def _assign_replay_chunk(df: DataFrame, num_chunks: int) -> Column:
    """Assign rows to similarly sized chunks, ordered by ``received_at`` date if available."""
    chunk_sql = f"pmod(xxhash64(*), {num_chunks})"
    if "received_at" in df.columns:
        day_sql = "unix_date(CAST(received_at AS date))"
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        counts_df = df.groupBy(F.expr(f"{day_sql} AS day")).count()
        cutoffs = counts_df.select(
            F.percentile("day", quantiles, F.col("count"))
        ).first()[0] or [0]
        chunk_sql = f"size(filter(array({', '.join(map(str, set(cutoffs)))}), d -> d < {day_sql}))"
    return F.expr(f"lpad({chunk_sql}, 6, '0')")
