"""Pack documents into training sequences using best-fit decreasing, checked against lower bounds.

The bounds use the dual feasible functions from Fekete and Schepers, "New classes of fast lower
bounds for bin packing problems" (2001).
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import Columns, batches_of, map_texts, ship_library
from varve.llm.tokens import worker_tokenizer
from varve.llm.words import expand
from varve.sources.scratch import materialize

# Each distinct word is looked up once per block, so larger blocks save more lookups.
_TOKENIZER_BLOCK_BYTES = 4 * 2**20

# Lengths are rounded to multiples of 1/2, 1/3, ... of a sequence, up to this denominator.
_FINEST_ROUNDING = 20

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "filled", "gap")


@dataclass(frozen=True)
class Packer:
    """Split tokenized documents into pieces and pack them into sequences of ``capacity`` tokens.

    Pieces are hashed into partitions of about ``partition_pieces`` rows, so each partition reflects
    the corpus length distribution regardless of skew. Each is packed with best-fit decreasing and
    compared with a lower bound. A partition that meets its bound is optimal and final. In the
    others, partially filled sequences are reshuffled and repacked up to ``exchanges`` times. A new
    packing is kept only if it uses fewer sequences.
    """

    capacity: int
    partition_pieces: int = 50_000
    exchanges: int = 3

    def cut(self, docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
        """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each piece.

        ``end_id`` is appended to each document's tokens; null or empty text yields only ``end_id``.
        Only documents that exceed the capacity are split, and every piece after the first is full.
        ``ids`` holds little-endian uint32 values. Rows with null or duplicate ids are kept. Empty
        input produces no pieces, and other columns are ignored.
        """
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        return map_texts(
            docs.select("doc_id", "text"),
            partial(
                _tokenize_batch,
                definition=definition,
                end_id=end_id,
                capacity=self.capacity,
            ),
            "doc_id bigint, piece int, start bigint, length bigint, ids binary",
            _TOKENIZER_BLOCK_BYTES,
        )

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id``, ``offset`` and ``gap``. No ``length`` may exceed the capacity.

        ``gap`` is the number of sequences by which the piece's final partition exceeded its lower
        bound; 0 means it is optimal. All columns are shuffled, so drop ``ids`` first.
        """
        # Salt duplicate rows with a copy number so they spread across partitions like other rows.
        row_counts = pieces.select(F.struct("*").alias("item")).groupBy("item").count()
        salted = row_counts.selectExpr("item", "explode(sequence(1, count)) AS copy")
        hash_expr = "xxhash64(item, copy) AS lot"
        hashed = _materialize_pieces(
            salted.selectExpr("item", "item.length", hash_expr)
        )

        pending = hashed.selectExpr("*", "lot AS sequence_id")
        count = hashed.count()
        completed = []
        needs_repack = F.expr(f"gap > 0 AND filled < {self.capacity}")
        for attempt in range(self.exchanges + 1):
            num_partitions = max(1, math.ceil(count / self.partition_pieces))
            packed = materialize(
                self._pack_partitions(pending, num_partitions, attempt)
            )
            completed.append(packed.filter(~needs_repack))
            pending = packed.filter(needs_repack)
            if num_partitions == 1 or not (count := pending.count()):
                break
        placements = reduce(DataFrame.unionByName, completed, pending)
        return placements.select("item.*", "sequence_id", "offset", "gap")

    def place_with_ids(self, pieces: DataFrame) -> DataFrame:
        """Place the pieces from ``cut`` and keep their ``ids``, which are shuffled only once."""
        join_key = "struct(doc_id, piece, xxhash64(ids) AS digest) AS identity"
        keyed = _materialize_pieces(pieces.selectExpr("*", join_key))
        token_ids = keyed.select("identity", "ids").dropDuplicates(["identity"])
        return (
            self.place(keyed.drop("ids")).join(token_ids, "identity").drop("identity")
        )

    def sequences(self, pieces: DataFrame) -> DataFrame:
        """Pack the output of ``cut`` and return each sequence's ``ids`` and ``pieces`` in order."""
        sorted_parts = "array_sort(collect_list(struct(offset, doc_id, piece, ids)))"
        return (
            self.place_with_ids(pieces.select("doc_id", "piece", "length", "ids"))
            .groupBy("sequence_id")
            .agg(F.expr(f"{sorted_parts} AS parts"))
            .selectExpr(
                "sequence_id",
                "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
                "transform(parts, p -> struct(p.offset, p.doc_id, p.piece)) AS pieces",
            )
        )

    def _pack_partitions(
        self, pending: DataFrame, num_partitions: int, attempt: int
    ) -> DataFrame:
        """Hash-partition by sequence and repack each partition if that uses fewer sequences."""

        def repack(key: tuple, pieces: pa.Table) -> pa.Table:
            pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
            lengths = pieces["length"].to_numpy()
            _, current_bins = np.unique(
                pieces["sequence_id"].to_numpy(), return_inverse=True
            )
            bins = min(current_bins, best_fit(lengths, self.capacity), key=np.max)
            bin_sizes, offsets = _bin_sizes_and_offsets(bins, lengths)
            base_id = (key[0].as_py() * (self.exchanges + 1) + attempt) << 32
            gap = len(bin_sizes) - lower_bound(lengths, self.capacity)
            placement = (
                base_id + bins,
                offsets,
                bin_sizes[bins],
                np.full(len(bins), gap),
            )
            passthrough_cols = {
                name: pieces[name] for name in ("item", "length", "lot")
            }
            return pa.table(passthrough_cols | dict(zip(_PLACEMENT_COLUMNS, placement)))

        df = pending.select("item", "length", "lot", "sequence_id")
        schema = df.withColumns(
            dict.fromkeys(_PLACEMENT_COLUMNS, F.lit(None).cast("long"))
        ).schema
        partition_id = F.pmod(F.xxhash64("sequence_id"), F.lit(num_partitions))
        ship_library(df.sparkSession)
        return (
            df.withColumn("part", partition_id)
            .groupBy("part")
            .applyInArrow(repack, schema)
        )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in input order, to the fullest bin it fits in; return the bin indices."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r tokens of free space.
    free_space_mask, num_bins, assignments = 0, 0, []
    for length in lengths.tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            assignments.append(num_bins)
            num_bins += 1
        bins_by_free_space[free_space - length].append(assignments[-1])
        free_space_mask |= 1 << (free_space - length)
    return np.array(assignments, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function transforms lengths so that any set that fit in a bin still fits. The
    transformed total, measured in bins, is therefore a lower bound. Each rounding is combined with
    each threshold: lengths below the threshold count as zero, and lengths that leave less free
    space than the threshold count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    roundings = [(sizes, capacity)]
    for k in range(1, _FINEST_ROUNDING):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        roundings.append(
            (np.where(remainder == 0, sizes * k, quotient * capacity), k * capacity)
        )

    thresholds = np.arange(1, max(1, capacity // 2) + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    bound = 0
    for rounded_sizes, scaled_capacity in roundings:
        totals = np.cumsum(counts * rounded_sizes)
        medium_totals = totals[capacity - thresholds] - totals[thresholds - 1]
        bound = max(
            bound, int(np.max(num_large_items - (-medium_totals // scaled_capacity)))
        )
    return bound


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    """Materialize pieces, limiting batch size to avoid buffering more than one tokenizer block."""
    with batches_of(pieces.sparkSession, _TOKENIZER_BLOCK_BYTES * 3 // 4):
        return materialize(pieces)


def _bin_sizes_and_offsets(
    bins: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's token count and each piece's offset within its bin."""
    bin_sizes = np.bincount(bins, lengths).astype(np.int64)
    sort_order = np.argsort(bins, kind="stable")
    ends = np.empty(len(bins), np.int64)
    ends[sort_order] = np.cumsum(lengths[sort_order])
    return bin_sizes, ends - lengths - (np.cumsum(bin_sizes) - bin_sizes)[bins]


def _tokenize_batch(
    docs: pa.RecordBatch, definition: str, end_id: int, capacity: int
) -> Columns:
    encoded = worker_tokenizer(definition).encode(docs["text"])
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    doc_idx, piece_idx = expand(-(-token_counts // capacity))
    ends = ((token_counts - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": ends - lengths,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
    }
