import random

import pytest

from tests.comparing import assert_rows_equal
from varve.operators.cumulative import CumulativeDimension, collect_items

DIMENSION = CumulativeDimension(("id",), "period", ("label",), "items")
ENTRY_SCHEMA = "id int, label string, items array<int>, period int"
LAST_PERIOD = 6


@pytest.fixture(scope="module")
def entry_rows():
    rng = random.Random(1)
    return [
        (entity, rng.choice([None, "", "a", "b"]), [period] * rng.randint(1, 3), period)
        for entity in range(60)
        for period in range(LAST_PERIOD + 2)
        if rng.random() < 0.35
    ]


def reference_snapshot(entry_rows, period):
    for entity in {row[0] for row in entry_rows}:
        history = [row for row in entry_rows if row[0] == entity and row[3] <= period]
        if history:
            labels = [None, *(row[1] for row in history if row[1] is not None)]
            items = [item for row in history for item in row[2]]
            yield entity, labels[-1], items, history[-1][3] == period, period


def test_all_snapshots_match_reference(frame, entry_rows):
    expected = [
        row
        for period in range(LAST_PERIOD + 1)
        for row in reference_snapshot(entry_rows, period)
    ]
    assert_rows_equal(
        DIMENSION.snapshots(frame(ENTRY_SCHEMA, entry_rows), LAST_PERIOD), expected
    )


def test_single_snapshot_matches_reference(frame, entry_rows):
    snapshot = DIMENSION.snapshot(
        frame(ENTRY_SCHEMA, reversed(entry_rows)), LAST_PERIOD
    )
    assert_rows_equal(snapshot, reference_snapshot(entry_rows, LAST_PERIOD))


def test_incremental_loads_from_empty_table_match_reference(frame, entry_rows):
    entries = frame(ENTRY_SCHEMA, entry_rows)
    snapshot = frame(ENTRY_SCHEMA, [])
    for period in range(LAST_PERIOD + 1):
        snapshot = DIMENSION.advance(snapshot, entries, period)
    assert_rows_equal(snapshot, reference_snapshot(entry_rows, LAST_PERIOD))


def test_turning_points_omit_interior_of_inactive_ranges(frame):
    entries = frame(
        ENTRY_SCHEMA, [(1, "a", [0], 0), (1, "b", [5], 5), (1, "b", [6], 6)]
    )
    points = DIMENSION.turning_points(entries, 10).select("period", "is_active")
    active, inactive = [0, 5, 6], [1, 4, 7, 10]
    assert_rows_equal(
        points, [(period, period in active) for period in active + inactive]
    )


def test_unnest_returns_collected_items_in_order(frame):
    facts = frame(
        "id int, name string, size int", [(1, "b", None), (1, "a", 2), (2, "c", 3)]
    )
    nested = collect_items(facts, ["id"], "items", ["size", "name"], order_by="name")
    assert_rows_equal(
        DIMENSION.unnest(nested), [(1, 1, 2, "a"), (1, 2, None, "b"), (2, 1, 3, "c")]
    )
