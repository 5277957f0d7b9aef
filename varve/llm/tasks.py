"""Helpers for running NumPy kernels in Spark tasks on size-bounded Arrow batches."""

import io
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from varve.session import scoped_settings
from varve.sources.scratch import create_scratch_folder

# Kernels use about 40 bytes of memory per byte of text. Blocks of this size fit in the CPU cache.
BLOCK_BYTES = 2**18

Columns = Mapping[str, np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]

TextKernel = Callable[[list[str]], pa.Array]
"""A function that maps a block of complete texts to one value per text."""

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def text_or_empty(text: Column | str = "text") -> Column:
    """Sanitize kernel input: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def in_blocks(kernel: TextKernel, texts: pa.Array) -> pa.Array:
    """Apply a kernel to texts in size-bounded blocks and concatenate the results."""
    blocks = _block_slices(texts, BLOCK_BYTES)
    return pa.concat_arrays([kernel(texts[block].to_pylist()) for block in blocks])


def apply_to_texts(kernel: TextKernel, text: Column | str, result_type: str) -> Column:
    """Apply a text kernel to a column, producing one value per text."""
    return apply_to_column(partial(in_blocks, kernel), text_or_empty(text), result_type)


def apply_to_column(
    kernel: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply a kernel to a column as an Arrow UDF. It must return one value per input value."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(values: pa.Array) -> pa.Array:
        return kernel(values).cast(arrow_type)

    return F.arrow_udf(apply, result_type)(column)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    rebatch: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply a kernel to each batch yielded by ``rebatch``. It may return any number of rows."""
    ship_library(rows.sparkSession)
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for columns in map(kernel, rebatch(batches)):
            yield pa.record_batch(
                [pa.array(columns[f.name], f.type) for f in fields], fields
            )
        # Release memory: the worker outlives the task and may idle until the application ends.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(apply, schema)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a kernel to batches of at most ``block_bytes`` of ``text``, excluding the first row."""

    def split_into_blocks(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[block] for block in _block_slices(batch["text"], block_bytes)
            )

    return map_batches(
        rows.withColumn("text", text_or_empty()), kernel, schema, split_into_blocks
    )


def map_groups(
    rows: DataFrame, key: str, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a kernel to batches sorted by an integer key, never splitting a group across batches.

    The caller must bound the group size. Small groups share a batch to avoid one call per group.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            keys = batch[key].to_numpy()
            if last_group_start := np.searchsorted(keys, keys[-1]):
                yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
        yield from pending

    sorted_df = rows.repartition(key).sortWithinPartitions(key)
    return map_batches(sorted_df, kernel, schema, rebatch_by_group)


def batches_of(spark: SparkSession, batch_bytes: int) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size. Both the JVM and a worker hold each batch."""
    return scoped_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    )


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    return np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [len(keys) > 0]])
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to executors once, unless it was already submitted as an archive."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark)
    folder.write_new_file(f"{folder.name}.zip", zip_buffer.getvalue())
    context.addPyFile((folder / f"{folder.name}.zip").path)
    _contexts_with_library.add(context)


def _block_slices(texts: pa.Array, block_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(end_offsets // block_bytes))
    ]
