import json
import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_web_event, jan
from tests.comparing import assert_rows_equal
from varve.sources.csv import write_csv
from varve.streaming.landing import INGESTED_EVENTS, REJECTED_LINES, ingest_csv

SPECIAL_CSV_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "😀",
    "\\N",
]

HEADER = "url,received_at,event_time,host,device_id,user_id\n"
NOON = "2023-01-01 12:00:00"


def test_special_characters_round_trip_and_files_are_ingested_once(
    source, warehouse, tmp_path
):
    rng = random.Random(5)
    # Random strings of special characters to exercise CSV escaping.
    texts = [
        None,
        *(
            "".join(rng.choices(SPECIAL_CSV_FRAGMENTS, k=rng.randint(0, 5)))
            for _ in range(2000)
        ),
    ]
    hits = [
        make_web_event(10**20 - 1, jan(1), host=rng.choice(texts), url=text)
        for text in texts
    ]
    first_df = source("web_events", hits)
    second_df = source("web_events", [make_web_event(None, jan(2))] * 2)
    input_dir = tmp_path / "inbox"

    for name, events_df in {"first": first_df, "second": second_df}.items():
        write_csv(events_df.select(*reversed(events_df.columns)), str(input_dir / name))
        ingest_csv(str(input_dir), warehouse)
    ingest_csv(str(input_dir), warehouse)

    ingested_table = warehouse.table(INGESTED_EVENTS)
    assert ingested_table.partitions() == [jan(1), jan(2)]
    assert_rows_equal(
        ingested_table.read().drop("event_date"), first_df.union(second_df)
    )


def test_large_partition_is_split_into_size_limited_files(
    spark, source, warehouse, tmp_path
):
    # Synthetic data: many short URLs, then 80 MB of long ones with line breaks.
    url = F.expr(r"concat(id, '\n', repeat('😀', if(id < 40000, 1, 10000)))")
    template_df = source("web_events", [make_web_event(1, jan(1))])
    numbered_df = spark.range(42_000, numPartitions=1).crossJoin(
        F.broadcast(template_df)
    )
    events_df = numbered_df.withColumn("url", url).drop("id")
    input_dir = tmp_path / "inbox"

    write_csv(events_df, str(input_dir))
    ingest_csv(str(input_dir), warehouse)

    assert max(file.stat().st_size for file in input_dir.glob("*.csv")) < 33 * 2**20
    ingested_df = warehouse.table(INGESTED_EVENTS).read().drop("event_date")
    assert_rows_equal(
        ingested_df.selectExpr("xxhash64(*)"), events_df.selectExpr("xxhash64(*)")
    )


def test_single_long_row_does_not_cause_small_files(spark, tmp_path):
    ids_df = spark.range(4100, numPartitions=1)
    urls_df = ids_df.selectExpr("repeat('x', if(id < 4099, 1, 1000000)) AS url")
    write_csv(urls_df, str(tmp_path / "inbox"))
    assert len(list(tmp_path.glob("inbox/*.csv"))) == 1


def test_input_dirs_may_differ_in_column_order_and_extra_columns(
    source, warehouse, tmp_path
):
    events_df = source("web_events", [make_web_event(1, jan(1), device=2)])
    layouts = {
        "old": events_df.columns,
        "new": ["'x' AS campaign", *sorted(events_df.columns)],
    }
    for name, columns in layouts.items():
        write_csv(events_df.selectExpr(*columns), str(tmp_path / name))
        ingest_csv(str(tmp_path / name), warehouse)
    assert_rows_equal(
        warehouse.table(INGESTED_EVENTS).read().drop("event_date"),
        events_df.union(events_df),
    )


def test_malformed_lines_are_quarantined_with_text_and_reason(warehouse, tmp_path):
    # Synthetic malformed lines and their expected rejection reasons.
    expected_reasons = {
        f"/,{NOON},unknown,h,1,1": "event_time is not a timestamp_ntz",
        f"/,{NOON},{NOON},h,1,1.5": "user_id is not a decimal(20,0)",
        f"/,,{NOON},h,1,1": "received_at is missing",
        f"/,{NOON},{NOON},h,1": "wrong number of fields",
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "hits.csv").write_text(
        HEADER + "\n".join([f"/,{NOON},{NOON},h,1,1", *expected_reasons])
    )

    ingest_csv(str(input_dir), warehouse)

    rejected = {
        row.reason: row for row in warehouse.table(REJECTED_LINES).read().collect()
    }
    assert warehouse.table(INGESTED_EVENTS).read().count() == 1
    assert set(rejected) == set(expected_reasons.values())
    assert (
        json.loads(rejected["user_id is not a decimal(20,0)"].text)["user_id"] == "1.5"
    )
    assert rejected["wrong number of fields"].text == f"/,{NOON},{NOON},h,1"
    assert all(row.source_file.endswith("hits.csv") for row in rejected.values())


def test_header_missing_required_column_raises(warehouse, tmp_path):
    (tmp_path / "hits.csv").write_text(HEADER.replace("host", "site"))
    with pytest.raises(ValueError, match="host"):
        ingest_csv(str(tmp_path), warehouse)


def test_empty_input_dir_is_a_noop(warehouse, tmp_path):
    ingest_csv(str(tmp_path), warehouse)
    assert warehouse.table(INGESTED_EVENTS).partitions() == []
