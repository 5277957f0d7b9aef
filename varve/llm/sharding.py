"""Split documents into balanced, contiguous shards using global prefix sums of their byte sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.prefix_sums import with_prefix_sums
from varve.sources.scratch import materialize, temporary_tables


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``extra_cols``, ``size``, ``shard`` and ``slot`` for every row.

    Documents are sorted by ``key`` and then ``doc_id``, nulls first, and split into equal byte
    ranges. A document's size is the UTF-8 byte length of its text plus 1, or 1 for null text.
    ``slot`` is the zero-based row number within a shard; duplicate rows get separate slots. Empty
    input produces no rows, and other columns are ignored.

    Documents with the same key form a group. A group is split across shards only if it is larger
    than the largest document, so no shard deviates from the mean by more than that document's size.
    A very long text can therefore leave shards empty. Texts are read once and never shuffled.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sizes = docs.select(
        F.struct((F.col("doc_id") if key is None else key).alias("value")).alias("key"),
        "doc_id",
        F.expr("zeroifnull(octet_length(text)) + 1L AS size"),
        F.struct("doc_id", *extra_cols).alias("carried"),
    )
    with temporary_tables() as store:
        sums = {"bytes_before": "size", "rows_before": F.lit(1)}
        offsets = materialize(
            with_prefix_sums(store(sizes), ["key", "doc_id"], sums, store=store)
        )
    total_size, max_size = offsets.selectExpr(
        "ifnull(sum(size), 1)", "ifnull(max(size), 1)"
    ).first()

    def shard_at(doubled_offset: str) -> str:
        return f"int(CAST({doubled_offset} AS decimal(20)) * {shards} DIV {2 * total_size})"

    # At most two rows touch each boundary, so the broadcast size is bounded by the shard count.
    midpoint_shard = shard_at("2 * bytes_before + size")
    on_boundary = (
        f"{shard_at('2 * bytes_before - 1')} < {shard_at('2 * (bytes_before + size)')}"
    )
    group_shards = (
        offsets.join(
            F.broadcast(offsets.filter(on_boundary).select("key")), "key", "left_semi"
        )
        .groupBy("key")
        .agg(F.expr("min(bytes_before) AS bytes_before"), F.expr("sum(size) AS size"))
        .filter(f"size <= {max_size}")
        .selectExpr("key", f"{midpoint_shard} AS group_shard")
    )
    assignments = offsets.join(F.broadcast(group_shards), "key", "left").selectExpr(
        "*", f"coalesce(group_shard, {midpoint_shard}) AS shard"
    )
    first_rows = assignments.groupBy("shard").agg(
        F.expr("min(rows_before) AS first_row")
    )
    return assignments.join(F.broadcast(first_rows), "shard").selectExpr(
        "carried.*", "size", "shard", "rows_before - first_row AS slot"
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, key: Column | None = None
) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new Parquet directory, partitioned by shard.

    A large shard is written by multiple tasks; its part files are numbered in slot order.
    """
    join_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("identity")
    assignments = assign_shards(docs, shards, key, [join_key])
    texts = docs.select(join_key, "text").dropDuplicates(["identity"])
    sharded_docs = assignments.join(texts, "identity").select(
        "shard", "doc_id", "slot", "text"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
