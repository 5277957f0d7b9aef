import inspect
import re
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, plan
from varve.catalog import QUERIES

# Reports that return a fixed set of rows regardless of the source data.
FIXED_ROW_COUNTS = {
    "actor_dimension_catch_up": 3,
    "match_sort_layouts": 5,
    "source_period_bounds": 4,
    "web_tables_catch_up": 10,
    "web_tables_reload": 35,
}

# All queries that write tables, except user_devices_next_day, which advances on each run by design.
IDEMPOTENT_LOADS = [
    query
    for name, query in QUERIES.items()
    if "table_dir" in inspect.signature(query).parameters
    and name != "user_devices_next_day"
]


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_handles_empty_sources(empty_results, query):
    assert len(empty_results(query).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_plan_has_no_cross_joins_or_python_udfs(sample_results, query):
    assert not re.search("Cartesian|NestedLoop|Python", plan(sample_results(query)))


@pytest.mark.parametrize("query", IDEMPOTENT_LOADS)
def test_load_is_idempotent(repeated_results, query):
    assert_rows_equal(*repeated_results(query))


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
