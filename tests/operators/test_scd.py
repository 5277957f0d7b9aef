import random

from tests.comparing import assert_rows_equal
from varve.operators.scd import Type2History

HISTORY = Type2History(("id",), ("state",), "year", "first", "last", labels=("name",))
SNAPSHOT_SCHEMA = "id string, name string, state string, year int"
INTERVAL_SCHEMA = "id string, name string, state string, first int, last int, year int"


def make_yearly_snapshots(*states, name="n"):
    return [("a", name, state, year) for year, state in enumerate(states, start=1)]


def test_streak_id_starts_at_zero_and_increments_on_change(frame):
    streaks = HISTORY.change_streaks(
        frame(SNAPSHOT_SCHEMA, make_yearly_snapshots("good", "good", None, "good"))
    )
    assert_rows_equal(
        streaks.select(
            "year", "previous_state", "change_indicator", "streak_identifier"
        ),
        [(1, None, 0, 0), (2, "good", 0, 0), (3, "good", 1, 1), (4, None, 1, 2)],
    )


def test_recurring_and_null_states_start_new_intervals(frame):
    snapshots = frame(
        SNAPSHOT_SCHEMA,
        make_yearly_snapshots("good", "good", "good", None, None, "good", "later"),
    )
    intervals = HISTORY.backfill(snapshots, 6).select("state", "first", "last", "year")
    assert_rows_equal(
        intervals, [("good", 1, 3, 6), (None, 4, 5, 6), ("good", 6, 6, 6)]
    )


def test_label_change_or_missing_period_does_not_start_interval(frame):
    snapshots = frame(
        SNAPSHOT_SCHEMA, [("a", "old", "good", 1), ("a", "new", "good", 4)]
    )
    assert_rows_equal(HISTORY.backfill(snapshots, 4), [("a", "new", "good", 1, 4, 4)])


def test_merge_handles_unchanged_changed_missing_and_new_keys(frame):
    open_rows = [(key, "old", "good", 2, 3, 3) for key in ("same", "changed", "gone")]
    history = frame(INTERVAL_SCHEMA, [("same", "old", "bad", 1, 1, 3), *open_rows])
    states = {"same": "good", "changed": None, "fresh": None}
    snapshot = frame(
        SNAPSHOT_SCHEMA, [(key, "new", state, 4) for key, state in states.items()]
    )
    assert_rows_equal(
        HISTORY.merge(history, snapshot, 4),
        [
            ("same", "old", "bad", 1, 1, 4),
            ("same", "new", "good", 2, 4, 4),
            ("changed", "old", "good", 2, 3, 4),
            ("changed", "new", None, 4, 4, 4),
            ("gone", "old", "good", 2, 3, 4),
            ("fresh", "new", None, 4, 4, 4),
        ],
    )


def test_incremental_merges_match_backfill(frame):
    rng = random.Random(2)
    rows = [
        (str(key), rng.choice("xy"), rng.choice(["good", "good", "bad", None]), year)
        for key in range(50)
        for year in range(rng.randint(1, 5), 6)
    ]
    snapshots = frame(SNAPSHOT_SCHEMA, rows)
    history = []
    for year in range(1, 6):
        merged = HISTORY.merge(
            frame(INTERVAL_SCHEMA, history), snapshots.filter(f"year = {year}"), year
        )
        history = merged.collect()
    assert_rows_equal(history, HISTORY.backfill(snapshots, 5))


def test_point_in_time_lookup_returns_effective_state_or_null(frame):
    history = frame(
        INTERVAL_SCHEMA, [("a", "n", "good", 2, 3, 4), ("a", "n", "bad", 4, 4, 4)]
    )
    lookup_keys = frame(
        "id string, at int", [("a", year) for year in (1, 2, 3, 4, 5, None)]
    )
    actual = HISTORY.state_at(lookup_keys, history, "at").select("at", "state")
    assert dict(actual.collect()) == {
        1: None,
        2: "good",
        3: "good",
        4: "bad",
        5: None,
        None: None,
    }


def test_difference_lists_whole_intervals_and_ignores_labels(frame):
    old = frame(
        INTERVAL_SCHEMA, [("a", "old", None, 1, 1, 3), ("a", "old", "good", 2, 3, 3)]
    )
    new = frame(
        INTERVAL_SCHEMA, [("a", "new", None, 1, 1, 3), ("a", "new", "bad", 2, 3, 3)]
    )
    changes = [("delete", "a", "good", 2, 3), ("insert", "a", "bad", 2, 3)]
    assert_rows_equal(HISTORY.difference(old, new), changes)


def test_reconcile_reports_overlaps_mismatches_and_gaps(frame):
    snapshots = frame(
        SNAPSHOT_SCHEMA, make_yearly_snapshots("good", "good", "good", "good")
    )
    history = frame(
        INTERVAL_SCHEMA, [("a", "n", "good", 1, 2, 4), ("a", "n", "bad", 2, 3, 4)]
    )
    report = HISTORY.reconcile(history, snapshots)
    status_columns = ["confirmed", "overlapping", "contradicted", "uncovered"]
    assert_rows_equal(
        report.select("year", *status_columns),
        [(1, 1, 0, 0, 0), (2, 0, 1, 0, 0), (3, 0, 0, 1, 0), (4, 0, 0, 0, 1)],
    )
