from datetime import date

import pytest

from tests.building import jan
from tests.comparing import assert_rows_equal
from varve.functions.dates import days_between
from varve.operators.datelists import DateLists
from varve.operators.engagement import (
    cohort_retention,
    growth_accounting,
    rolling_active_counts,
)

DATE_LISTS = DateLists(("id",), "dates")


def make_date_list_rows(**days):
    return [
        (key, [jan(day) for day in day_numbers]) for key, day_numbers in days.items()
    ]


@pytest.fixture
def lists(frame):
    return lambda **days: frame(
        "id string, dates array<date>", make_date_list_rows(**days)
    )


def test_collect_returns_distinct_dates_in_descending_order(frame):
    events = frame("id string, day date", [("a", jan(day)) for day in (1, 3, 1, -5)])
    assert_rows_equal(DATE_LISTS.collect(events), make_date_list_rows(a=[3, 1, -5]))


def test_collect_preserves_all_dates_in_long_range_spanning_epoch(frame):
    days = days_between(date(1969, 9, 1), date(1970, 5, 1))
    events = frame("id string, day date", [("a", day) for day in days])
    assert_rows_equal(DATE_LISTS.collect(events), [("a", days[::-1])])


def test_prepend_handles_active_inactive_and_new_keys(lists):
    result = DATE_LISTS.prepend(
        lists(active=[2, 1], idle=[1]), lists(active=[3], new=[3])
    )
    assert_rows_equal(result, make_date_list_rows(active=[3, 2, 1], idle=[1], new=[3]))


def test_merge_inserts_late_dates_in_order_without_duplicates(lists):
    assert_rows_equal(
        DATE_LISTS.merge(lists(a=[5, 1]), lists(a=[3, 1])),
        make_date_list_rows(a=[5, 3, 1]),
    )


def test_snapshots_exclude_future_dates(lists):
    snapshots = DATE_LISTS.snapshots(
        lists(old=[9, 2, -40], new=[3], future=[9]), jan(1), jan(3)
    )
    assert_rows_equal(
        snapshots,
        [
            ("old", [jan(-40)], jan(1)),
            ("old", [jan(2), jan(-40)], jan(2)),
            ("old", [jan(2), jan(-40)], jan(3)),
            ("new", [jan(3)], jan(3)),
        ],
    )


def test_calendar_counts_inactive_days_from_before_range_start(lists):
    calendar = DATE_LISTS.calendar(lists(old=[3, -9], new=[2]), jan(1), jan(3))
    days_inactive_by_key = {"old": [10, 11, 0], "new": [None, 0, 1]}
    expected = [
        (key, jan(day), days_inactive == 0, days_inactive)
        for key, series in days_inactive_by_key.items()
        for day, days_inactive in enumerate(series, start=1)
    ]
    assert_rows_equal(calendar, expected)


def test_calendar_is_empty_when_start_is_after_end(lists):
    assert DATE_LISTS.calendar(lists(a=[2]), jan(3), jan(1)).isEmpty()


def test_activity_streaks_span_year_boundary(lists):
    streaks = DATE_LISTS.spells(lists(a=[7, 3, 1, 0, -1]))
    assert_rows_equal(
        streaks.drop("id"),
        [(jan(-1), jan(1), 3, None), (jan(3), jan(3), 1, 1), (jan(7), jan(7), 1, 3)],
    )


def test_rolling_counts_drop_user_at_window_boundary(lists):
    counts = rolling_active_counts(lists(once=[1], often=[33, 32, 8, 7, 1]), DATE_LISTS)
    expected = {1: (2, 2, 2), 7: (1, 2, 2), 8: (1, 1, 2), 32: (1, 1, 2), 33: (1, 1, 1)}
    assert_rows_equal(
        counts, [(jan(day), *user_counts) for day, user_counts in expected.items()]
    )


def test_growth_accounting_uses_previous_calendar_day_not_previous_row(lists):
    counts = growth_accounting(
        lists(stays=[2, 1], leaves=[1], returns=[5, 1]), DATE_LISTS
    )
    expected = {1: (3, 0, 0, 0, 0), 2: (0, 1, 0, 2, 0), 5: (0, 0, 1, 0, 2)}
    assert_rows_equal(
        counts, [(jan(day), *user_counts) for day, user_counts in expected.items()]
    )


def test_retention_is_relative_to_cohort_size(lists):
    retention = cohort_retention(lists(a=[4, 1], b=[1]), DATE_LISTS)
    assert_rows_equal(retention, [(jan(1), 0, 2, 2, 1.0), (jan(1), 3, 1, 2, 0.5)])
