"""CSV I/O that round-trips any string: an empty field is null and ``""`` is an empty string."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.conform import to_ddl
from varve.sources.raw import BATCH_BYTES

CORRUPT_RECORD_COLUMN = "unsplit_line"

# Multiline CSV files are not splittable in Spark, so keep each file to about this size.
TARGET_FILE_BYTES = 32 * 2**20

# Line sizes are measured in chunks of this many consecutive lines.
_LINES_PER_CHUNK = 4096

# Numbers and timestamps are short but slow to format, so assume a fixed size for each.
_VALUE_BYTES = 24

# Include a header, escape quotes by doubling them, and preserve whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "recursiveFileLookup": True,
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # Empty strings are read as null by default. A sentinel that no file contains prevents that.
    "nullValue": uuid.uuid4().hex,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files, with microsecond-precision timestamps.

    Files stay small regardless of partition size. Sizing them evaluates ``df`` a second time.
    """
    writer = df.write.options(
        **_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", _estimate_lines_per_file(df)).csv(path)


def _estimate_lines_per_file(df: DataFrame) -> int:
    """Estimate how many lines fit in a file, based on the chunk with the most bytes per line.

    Using the longest line could make every file tiny, while using the overall mean would let a run
    of long lines produce an oversized file. A task's final partial chunk is treated as a full
    chunk if it fits in one file.
    """
    text_columns = [
        f"`{name}`"
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    fixed_bytes = len(df.columns) + _VALUE_BYTES * (len(df.columns) - len(text_columns))
    line_sizes_df = df.select(
        F.expr(f"monotonically_increasing_id() DIV {_LINES_PER_CHUNK} AS run"),
        (F.octet_length(F.concat_ws("", *text_columns)) + fixed_bytes).alias("bytes"),
    )
    chunks_df = line_sizes_df.groupBy("run").agg(
        F.expr("count(*) AS lines"), F.expr("sum(bytes) AS bytes")
    )
    line_count_expr = f"if(bytes > {TARGET_FILE_BYTES}, lines, {_LINES_PER_CHUNK})"
    [lines_per_file] = chunks_df.selectExpr(
        f"min({line_count_expr} * {TARGET_FILE_BYTES} DIV bytes)"
    ).first()
    return lines_per_file or 1


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV column names under ``path``, or an empty list if there are no files yet."""
    if spark.read.text(path, recursiveFileLookup=True).isEmpty():
        return []
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def stream_csv(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Stream the CSV files under ``path`` as string columns, adding each row's ``source_file``.

    A mismatched header fails the stream. A record with the wrong number of fields is preserved
    in ``unsplit_line``. Fields may contain line breaks, so each file is read by a single task.
    """
    schema = to_ddl(dict.fromkeys([*header, CORRUPT_RECORD_COLUMN], "string"))
    reader = spark.readStream.schema(schema).options(
        **_READ_OPTIONS, maxBytesPerTrigger=BATCH_BYTES
    )
    return reader.csv(path).selectExpr("*", "_metadata.file_path AS source_file")
