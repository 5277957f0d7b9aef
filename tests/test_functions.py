from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.building import jan
from varve.functions import bitmaps
from varve.functions.dates import date_sql, days_between, month_end
from varve.functions.text import parse_minutes, contains_code, parse_lossless
from varve.functions.tiers import assign_tier

AS_OF = date_sql(jan(31))


@pytest.fixture
def evaluate(frame):
    def evaluate_column(column, data_type, values):
        result_df = frame(f"x {data_type}", [(value,) for value in values]).select(
            column
        )
        return [row[0] for row in result_df.collect()]

    return evaluate_column


def test_tier_thresholds_are_exclusive(evaluate):
    tiers = evaluate(assign_tier("x", (8, 7, 6)), "double", [8.25, 8, 7, 6, None])
    assert tiers == ["star", "good", "average", "bad", "bad"]


def test_day_offsets_map_to_distinct_bits_without_wraparound(evaluate):
    bits_by_offset = {
        0: 2**31,
        1: 2**30,
        6: 2**25,
        7: 2**24,
        31: 1,
        32: 0,
        64: 0,
        -1: 0,
    }
    days = [jan(31 - offset) for offset in bits_by_offset]
    assert evaluate(bitmaps.day_bit("x", AS_OF), "date", days) == list(
        bits_by_offset.values()
    )


def test_dates_to_bits_ignores_duplicate_dates(evaluate):
    date_lists = [[jan(31), jan(29), jan(29), jan(1)], []]
    assert evaluate(bitmaps.dates_to_bits("x", AS_OF), "array<date>", date_lists) == [
        2684354562,
        0,
    ]
    assert evaluate(
        bitmaps.dates_to_bits("x", AS_OF, days=2), "array<date>", date_lists
    ) == [2**31, 0]


def test_bits_are_formatted_and_counted_from_snapshot_date(evaluate):
    bit_string = "10100000000000000000000000000010"
    assert evaluate(bitmaps.to_bit_string("x"), "bigint", [2684354562, 0]) == [
        bit_string,
        "0" * 32,
    ]
    assert evaluate(bitmaps.to_bit_vector("x"), "bigint", [2684354562]) == [
        list(map(float, bit_string))
    ]
    assert evaluate(bitmaps.active_days("x", 7), "bigint", [2684354562]) == [2]


@pytest.mark.parametrize("span, oldest", [("daily", 0), ("weekly", 6), ("monthly", 31)])
def test_is_active_respects_window_boundary(evaluate, span, oldest):
    boundary_bit = 2 ** (31 - oldest)
    assert evaluate(
        bitmaps.is_active("x", span), "bigint", [boundary_bit, boundary_bit // 2]
    ) == [True, False]


def test_parse_minutes_accepts_only_well_formed_values(evaluate):
    valid = {"12:30": 12.5, "12": 12.0, "31:60": 32.0, "007:6": 7.1}
    # Synthetic malformed values.
    invalid = [
        "",
        "x",
        "12:",
        ":30",
        "1:2:3",
        " 12",
        "12\n",
        "-5",
        "1e2",
        "1.5",
        "١٢",
        None,
    ]
    minutes = evaluate(parse_minutes("x"), "string", [*valid, *invalid])
    assert minutes == [*valid.values(), *[None] * len(invalid)]


def test_contains_code_matches_case_sensitive_substrings(evaluate):
    comments = ["DNP - rest", "was DNP", "dnp", "", None]
    assert evaluate(contains_code("x", "DNP"), "string", comments) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_parse_lossless_returns_null_for_lossy_casts(evaluate):
    ids = evaluate(
        parse_lossless("x", "decimal(20,0)"), "string", ["9" * 20, "9" * 21, "1.5", ""]
    )
    assert ids == [Decimal("9" * 20), None, None, None]
    raw_values = [
        "2022-03-13 02:30:00.000001",
        "2023",
        "2023-02-30 00:00:00",
        "2023-01-01 00:00:00+02",
    ]
    timestamps = evaluate(parse_lossless("x", "timestamp_ntz"), "string", raw_values)
    assert timestamps == [datetime(2022, 3, 13, 2, 30, 0, 1), None, None, None]


def test_date_helpers_handle_edge_cases():
    assert month_end(date(2024, 2, 3)) == date(2024, 2, 29)
    assert month_end(date.max) == date.max
    assert days_between(jan(31), jan(32)) == [date(2023, 1, 31), date(2023, 2, 1)]
    assert days_between(jan(2), jan(1)) == []
