from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
    run_sql,
)
from varve.operators.sketches import daily_sketches, monthly_estimates
from varve.plans.engagement import queries
from varve.plans.engagement import sql as expected


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_query_sql_pairs(
    (queries.daily_active_user_counts, expected.ACTIVE_USERS),
    (queries.user_growth_accounting, expected.GROWTH_ACCOUNTING),
    (queries.user_cohort_retention, expected.COHORT_RETENTION),
    (queries.user_activity_spells, expected.ACTIVITY_STREAKS),
    (queries.browser_active_users, expected.BROWSER_AUDIENCE),
    (queries.daily_hits_quantiles, expected.DAILY_HIT_QUANTILES),
    (queries.user_device_identity_groups, expected.IDENTITY_GROUPS),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_monthly_visitor_estimates_are_within_tolerance_and_hits_are_exact(
    spark, sample_dir
):
    estimated = sorted(queries.host_visitors_approx(spark, sample_dir).collect())
    exact = sorted(run_sql(sample_dir, expected.EXACT_MONTHLY_VISITORS)[1])
    assert_rows_equal((row[:3] for row in estimated), (row[:3] for row in exact))
    assert all(
        is_close(estimated_row[3], exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_rolling_user_estimates_are_within_tolerance(spark, sample_dir):
    estimated = sorted(queries.active_users_approx(spark, sample_dir).collect())
    exact = sorted(run_sql(sample_dir, expected.EXACT_ROLLING_BROWSER_USERS)[1])
    assert_rows_equal((row[:2] for row in estimated), (row[:2] for row in exact))
    assert all(
        all(map(is_close, estimated_row[2:], exact_row[2:]))
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "'big' AS host",
        "date_add(DATE '2023-01-01', int(id % 3)) AS day",
        "id DIV 2 AS visitor",
    )
    sketches_df = daily_sketches(events_df, ["host"], "visitor")
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 17_000
    assert is_close(monthly_estimates(sketches_df, ["host"]).first().estimate, 300_000)
