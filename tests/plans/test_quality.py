from tests.comparing import assert_matches_sql, parametrize_query_sql_pairs
from varve.plans.quality import queries
from varve.plans.quality import sql as expected


@parametrize_query_sql_pairs(
    (queries.source_period_bounds, expected.PERIOD_BOUNDS),
    (queries.orphan_reference_audit, expected.ORPHANS),
    (queries.late_hits_audit, expected.LATE_ARRIVALS),
    (queries.heavy_hitter_keys, expected.HEAVY_HITTERS),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)
