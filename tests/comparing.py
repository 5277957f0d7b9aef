"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from varve.session import scoped_settings
from varve.sources.raw import SCHEMAS


def plain(value):
    """Convert nested values to tuples and round floats to twelve significant digits."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count occurrences of each normalized row, ignoring order."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"


def run_sql(source_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on the tables in ``source_dir`` and return the result's dtypes and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            conn.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        result = conn.sql(sql).to_arrow_table()
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    return dtypes, list(zip(*(column.to_pylist() for column in result.columns)))


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the columns, types and rows match the DuckDB result for the same sources."""
    expected_dtypes, expected_rows = run_sql(source_dir, sql)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(actual, expected_rows)


def parametrize_query_sql_pairs(*pairs):
    """Parametrize a test with (query, reference SQL) pairs."""
    return pytest.mark.parametrize(
        "query, sql", pairs, ids=[query.__name__ for query, _ in pairs]
    )


def plan(df: DataFrame) -> str:
    """Return the executed physical plan, or the initial plan if no action has run yet."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def has_bucketed_scans_without_shuffle(plan_text):
    """Return whether the plan has bucketed scans and none of them has an Exchange ancestor."""
    ancestors, shuffle_free = [], []
    for line in plan_text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if "SelectedBucketsCount" in line:
            shuffle_free.append(not any("Exchange" in node for _, node in ancestors))
        ancestors.append((depth, line))
    return bool(shuffle_free) and all(shuffle_free)


@contextmanager
def plans_of_writes(session: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of every write in the block, with automatic broadcast joins disabled."""
    plans, df_class = [], type(session.range(0))
    original_write = df_class.write.fget
    stdout_lock = Lock()

    def capture_plan_and_write(df: DataFrame):
        # Plans are captured from stdout, which is shared by concurrent writes.
        with stdout_lock:
            plans.append(plan(df))
        return original_write(df)

    with (
        scoped_settings(session, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(df_class, "write", property(capture_plan_and_write)),
    ):
        yield plans
