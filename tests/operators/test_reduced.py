import random
from datetime import date

from tests.building import jan
from tests.comparing import assert_rows_equal
from varve.operators.reduced import MonthlyArrays

MONTHLY_ARRAYS = MonthlyArrays(("id",), "month", {"counts": "n"})
DAILY_SCHEMA = "id string, day date, n bigint"
MONTHLY_SCHEMA = "id string, month date, counts array<bigint>"


def test_arrays_span_full_month_or_end_on_last_loaded_day(frame):
    days = [date(2024, 2, 29), date(2024, 3, 2), date(2024, 3, 4)]
    arrays = MONTHLY_ARRAYS.build(
        frame(DAILY_SCHEMA, [("a", day, 2**40 + 1) for day in days]), date(2024, 3, 3)
    )
    assert_rows_equal(
        arrays.drop("id"),
        [
            (date(2024, 2, 1), [0] * 28 + [2**40 + 1]),
            (date(2024, 3, 1), [0, 2**40 + 1, 0]),
        ],
    )


def test_load_day_writes_correct_index_regardless_of_load_order(frame):
    def load(existing, day, count, through):
        daily = frame(DAILY_SCHEMA, [("a", jan(day), count)])
        return MONTHLY_ARRAYS.load_day(
            frame(MONTHLY_SCHEMA, existing), daily, jan(day), jan(through)
        ).collect()

    initial = load([], 3, 2, through=3)
    assert initial[0].counts == [0, 0, 2]
    assert load(initial, 3, 2, through=3) == initial
    with_gap = load(initial, 5, 1, through=5)
    assert with_gap[0].counts == [0, 0, 2, 0, 1]
    assert load(with_gap, 1, 9, through=5)[0].counts == [9, 0, 2, 0, 1]


def test_incremental_loads_match_full_build(frame):
    rng = random.Random(3)
    rows = [
        (key, jan(day), rng.randint(1, 9)) for key in "abcdefgh" for day in range(1, 6)
    ]
    daily = frame(DAILY_SCHEMA, rng.sample(rows, 15))
    monthly_rows = []
    for day in map(jan, range(1, 6)):
        batch = daily.filter(daily.day == day)
        monthly_rows = MONTHLY_ARRAYS.load_day(
            frame(MONTHLY_SCHEMA, monthly_rows), batch, day, day
        ).collect()
    assert_rows_equal(monthly_rows, MONTHLY_ARRAYS.build(daily, jan(5)))


def test_corrections_overwrite_elements_and_return_only_affected_rows(frame):
    existing = frame(
        MONTHLY_SCHEMA, [("a", jan(1), [1, 2, 3]), ("b", jan(1), [4, 5, 6])]
    )
    corrected = MONTHLY_ARRAYS.correct(
        existing, frame(DAILY_SCHEMA, [("a", jan(2), 7), ("c", jan(3), 1)]), jan(3)
    )
    assert_rows_equal(corrected, [("a", jan(1), [1, 7, 3]), ("c", jan(1), [0, 0, 1])])


def test_combine_adds_increments_elementwise(frame):
    existing = frame(MONTHLY_SCHEMA, [("a", jan(1), [1] * 31), ("b", jan(1), [2] * 31)])
    increments = MONTHLY_ARRAYS.build(
        frame(DAILY_SCHEMA, [("a", jan(31), 5), ("c", jan(1), 3)])
    )
    combined = MONTHLY_ARRAYS.combine(existing.union(increments))
    expected = [("a", [1] * 30 + [6]), ("b", [2] * 31), ("c", [3] + [0] * 30)]
    assert_rows_equal(combined.drop("month"), expected)


def test_totals_cover_every_element_and_expand_to_daily_rows(frame):
    monthly = frame(
        MONTHLY_SCHEMA, [("a", jan(1), [1, 0, 2, 0, 1]), ("b", jan(1), [0, 3, 1, 0])]
    )
    daily_totals = MONTHLY_ARRAYS.expand(MONTHLY_ARRAYS.total(monthly, []))
    assert_rows_equal(
        daily_totals, [(jan(day), n) for day, n in enumerate([1, 3, 3, 0, 1], start=1)]
    )
