from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.building import jan
from tests.comparing import (
    assert_rows_equal,
    plan,
    plans_of_writes,
    has_bucketed_scans_without_shuffle,
)
from tests.stopping import Stopped, fail_before_publishing
from varve.operators.audits import domain_violations
from varve.sources import buckets, tables
from varve.sources.tables import LoadRejected, Table, TableSpec, Warehouse

SPEC = TableSpec(
    name="things",
    schema={"id": "bigint", "year": "int", "colour": "string"},
    key=("id", "year"),
    partition_by="year",
    bucket_by=("id",),
    audits={
        "colour": partial(domain_violations, column="colour", allowed=["red", "blue"])
    },
)


@pytest.fixture
def things(frame):
    return lambda *rows: frame("id int, year int, colour string", rows)


@pytest.fixture
def table(warehouse, things):
    table = warehouse.table(SPEC)
    table.replace(things((1, 9, "red"), (1, 10, "red"), (2, 10, None)))
    return table


def test_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table(SPEC)
    assert table.read().dtypes == list(SPEC.schema.items())
    assert table.read().isEmpty()
    assert (table.partitions(), table.latest(), table.notes()) == ([], None, {})


def test_overwrite_and_read_touch_only_target_partition(table):
    untouched_files = table.read([9]).inputFiles()
    table.replace(table.read([10]).filter("id = 2"), [10])
    assert_rows_equal(table.read(), [(1, 9, "red"), (2, 10, None)])
    assert table.read([9]).inputFiles() == untouched_files
    assert all("year=10" in path for path in table.read_latest().inputFiles())


def test_empty_overwrite_clears_and_registers_target_partitions(table, things):
    table.replace(things(), [10, 11])
    assert table.partitions() == [9, 10, 11]
    assert_rows_equal(table.read(), [(1, 9, "red")])


def test_full_overwrite_drops_partitions_missing_from_input(table, things):
    table.replace(things((5, 11, "blue")))
    assert table.partitions() == [11]


def test_append_preserves_existing_files(table, things):
    files_before = set(table.read().inputFiles())
    table.append(things((3, 10, None), (1, 11, None)))
    assert files_before < set(table.read().inputFiles())
    assert_rows_equal(
        table.read([10, 11]).select("id", "year"), [(1, 10), (2, 10), (3, 10), (1, 11)]
    )


def test_table_metadata_keeps_latest_value_per_key(table, things):
    table.replace(things(), [10], {"step": "replace", "first": True})
    table.append(things(), {"step": "append"})
    assert table.notes() == {"step": "append", "first": True}


def test_partition_is_compacted_when_appends_exceed_limit(table, things, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    for row_id in range(3, 8):
        table.append(things((row_id, 10, None)))
        assert (
            len({path.rpartition("/")[0] for path in table.read([10]).inputFiles()})
            <= 2
        )
    assert_rows_equal(
        table.read([10]).select("id"), [(row_id,) for row_id in range(1, 8)]
    )


def test_upsert_rewrites_one_shard_without_shuffling_existing_rows(
    spark, warehouse, monkeypatch
):
    spec = TableSpec(
        name="tallies",
        schema={"id": "bigint", "year": "int", "n": "bigint"},
        key=("id", "year"),
        partition_by="year",
        shard_by=("id",),
        combine=lambda df: df.groupBy("id", "year").agg(F.sum("n").alias("n")),
    )
    df = spark.range(99).selectExpr("id", "id % 2 AS year", "1 AS n")
    table = warehouse.table(spec)
    table.replace(df)
    table.upsert(df)
    files_before = set(table.read().inputFiles())

    with plans_of_writes(spark) as plans:
        table.upsert(df.filter("id = 7"))

    assert (
        len(files_before - set(table.read().inputFiles())) == 1
        and len(files_before) == 16
    )
    assert has_bucketed_scans_without_shuffle(plans[-1])
    assert spark.read.parquet(*table.read().inputFiles()).count() == 99

    monkeypatch.setattr(tables, "buckets_for", lambda size: 16)
    table.upsert(df.filter("id = 7"))
    assert len(table.shards_of(df)) == 16
    assert_rows_equal(table.read(), df.selectExpr("id", "year", "if(id = 7, 4, 2)"))


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ([(1, 10, "red"), (1, 10, "blue")], "duplicate_key"),
        ([(None, 10, "red")], "null_key"),
        ([(1, 10, "green")], "green"),
        ([(7, 9, "red")], "outside"),
    ],
)
def test_invalid_load_is_rejected_and_leaves_table_unchanged(
    table, things, rows, complaint
):
    files_before = set(table.read().inputFiles())
    with pytest.raises(LoadRejected, match=complaint):
        table.replace(things(*rows), [10], {"done": True})
    assert set(table.read().inputFiles()) == files_before
    assert table.notes() == {}


def test_load_interrupted_before_publish_is_not_visible(table, things):
    with fail_before_publishing(SPEC), pytest.raises(Stopped):
        table.replace(things((1, 11, "red")), [11])
    assert table.latest() == 10
    table.replace(things((1, 11, "blue")), [11])
    assert_rows_equal(table.read([11]), [(1, 11, "blue")])


def test_writer_cannot_overwrite_concurrently_published_load(spark, table, things):
    def publish_concurrent_load(staged_df):
        table.replace(things((1, 12, "red")), [12])
        return staged_df.filter("false")

    conflicting_writer = Table(
        spark, table.folder, replace(SPEC, audits={"slow": publish_concurrent_load})
    )
    with pytest.raises(FileExistsError):
        conflicting_writer.replace(things((1, 11, "red")), [11])
    assert table.partitions() == [9, 10, 12]


def test_reset_empties_table_without_deleting_files(table, tmp_path):
    files_before = set(tmp_path.rglob("*.parquet"))
    table.reset()
    assert table.partitions() == []
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_cleanup_removes_only_unused_loads_from_current_run(
    spark, warehouse, table, things
):
    current_run_table = Warehouse(spark, warehouse.folder.path).table(SPEC)
    current_run_table.replace(things((1, 9, "blue")))
    previous_run_loads = current_run_table.unused_loads()
    current_run_table.replace(things((2, 9, "blue")))
    assert (len(previous_run_loads), len(current_run_table.unused_loads())) == (1, 2)

    current_run_table.remove_own_unused_loads()

    assert current_run_table.unused_loads() == previous_run_loads
    assert_rows_equal(table.read(), [(2, 9, "blue")])


def test_supports_date_and_null_partitions_in_path_with_special_characters(
    spark, tmp_path, frame
):
    spec = TableSpec("days", {"day": "date", "n": "int"}, partition_by="day")
    table = Warehouse(spark, str(tmp_path / "our team's 100%")).table(spec)
    table.replace(frame("day date, n int", [(jan(2), 2), (None, 0), (jan(1), 1)]))
    assert table.partitions() == [None, jan(1), jan(2)]
    assert_rows_equal(table.read([None, jan(2)]), [(None, 0), (jan(2), 2)])


def test_bucketed_scan_avoids_shuffle_unless_bucket_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "our team's tables")
    df = spark.range(2000).selectExpr("id", "10 AS year", "'red' AS colour")
    Warehouse(spark, warehouse_dir).table(replace(SPEC, buckets=4)).replace(df)
    table = Warehouse(spark, warehouse_dir).table(SPEC)
    max_file_bytes = max(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    for limit, expect_shuffle in ((max_file_bytes, False), (max_file_bytes - 1, True)):
        monkeypatch.setattr(buckets, "MAX_BUCKET_BYTES", limit)
        assert (
            "Exchange" in plan(table.read([10]).groupBy("id").count())
        ) == expect_shuffle
        assert_rows_equal(table.read([10]), df)


@pytest.mark.parametrize(
    "key, by_bucket", [("id", True), ("if(id % 3 = 0, 0, id)", False)]
)
def test_skewed_key_disables_bucketed_scan(
    spark, warehouse, monkeypatch, key, by_bucket
):
    monkeypatch.setattr(buckets, "TARGET_BUCKET_BYTES", 1)
    spec = TableSpec(
        "skewed", {"k": "bigint", "v": "string"}, bucket_by=("k",), buckets=16
    )
    table = warehouse.table(spec)
    table.replace(spark.range(30_000).selectExpr(f"{key} AS k", "md5(string(id)) AS v"))
    assert table.reads_by_bucket() == by_bucket


def test_bucket_count_doubles_with_data_size():
    sizes = [2**30 - 1, 2**30, 2**31 - 1, 2**31, 2**60]
    assert [buckets.buckets_for(size) for size in sizes] == [
        None,
        32,
        32,
        64,
        buckets.MAX_BUCKETS,
    ]
