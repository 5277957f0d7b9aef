import numpy as np
import pandas as pd
import pytest

from tests.building import make_web_event, jan
from tests.comparing import assert_matches_sql, assert_rows_equal
from varve.plans.activity.model import user_lists
from varve.plans.hits import read_hits, filter_through_day
from varve.plans.learning import forecast, queries, returns, segments
from varve.plans.learning import sql as expected

CUTOFF = queries.DEFAULT_CUTOFF_DAY


def as_pandas(df, *key):
    return (
        pd.DataFrame(df.collect(), columns=df.columns).set_index(list(key)).sort_index()
    )


def assert_predicts_returns(users_pdf):
    positive_scores, negative_scores = (
        users_pdf.probability[users_pdf.returned == r].values for r in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores) / 2 + 0.5).mean()
    assert users_pdf.probability.between(0, 1).all()
    assert roc_auc >= 0.78
    assert (
        (users_pdf.probability - users_pdf.returned) ** 2
    ).mean() <= 0.8 * users_pdf.returned.var(ddof=0)


def predict_returns(date_lists_df, warehouse, training_df=None):
    model = returns.train(date_lists_df if training_df is None else training_df, CUTOFF)
    return returns.score(date_lists_df, returns.save(model, warehouse, CUTOFF), CUTOFF)


def test_return_predictions_are_accurate_without_data_leakage(
    spark, sample_dir, warehouse
):
    predictions_df = queries.user_return_prediction(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop("probability"), sample_dir, expected.RETURN_OUTCOMES
    )
    users_pdf = as_pandas(predictions_df, "user_id")
    assert_predicts_returns(users_pdf)

    as_of_cutoff_df = predict_returns(
        user_lists(filter_through_day(read_hits(spark, sample_dir), CUTOFF)), warehouse
    )
    assert np.allclose(
        as_pandas(as_of_cutoff_df, "user_id").probability, users_pdf.probability
    )


def test_return_model_stays_accurate_with_many_users_per_profile(
    spark, sample_dir, warehouse
):
    date_lists_df = user_lists(read_hits(spark, sample_dir))
    replicated_df = date_lists_df.selectExpr("*", "explode(sequence(1, 100)) AS copy")
    assert_predicts_returns(
        as_pandas(predict_returns(date_lists_df, warehouse, replicated_df), "user_id")
    )


def test_return_probability_is_one_half_without_history(hit_log, warehouse):
    [user] = predict_returns(
        user_lists(hit_log(make_web_event(1, CUTOFF))), warehouse
    ).collect()
    assert user.probability == pytest.approx(0.5)


def test_forecast_beats_previous_week_baseline_without_data_leakage(spark, sample_dir):
    forecast_df = queries.host_hits_forecast(spark, sample_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_hits"), sample_dir, expected.FORECAST_OUTCOMES
    )
    forecast_pdf = as_pandas(forecast_df, "host", "day")
    errors = (
        forecast_pdf[["forecast_hits", "baseline_hits"]]
        .sub(forecast_pdf.actual_hits, axis=0)
        .abs()
        .sum()
    )
    assert (
        np.isfinite(forecast_pdf.forecast_hits).all()
        and (forecast_pdf.forecast_hits >= 0).all()
    )
    assert errors.forecast_hits <= 0.95 * errors.baseline_hits

    as_of_cutoff_df = forecast.forecast_week(
        filter_through_day(read_hits(spark, sample_dir), CUTOFF), CUTOFF
    )
    assert np.allclose(
        as_pandas(as_of_cutoff_df, "host", "day").forecast_hits,
        forecast_pdf.forecast_hits,
    )


def test_forecast_falls_back_to_weekly_mean_without_history(hit_log):
    forecast_df = forecast.forecast_week(
        hit_log(*[make_web_event(1, jan(20))] * 14), jan(24)
    )
    assert_rows_equal(
        forecast_df.select("day", "forecast_hits"),
        [(jan(day), 2.0) for day in range(25, 32)],
    )


def test_segments_have_lower_inertia_than_active_day_count_baseline(
    spark, sample_dir, warehouse
):
    segmented_df = queries.user_activity_segments(
        spark, sample_dir, table_dir=warehouse.folder.path
    )
    assert_matches_sql(
        segmented_df.drop("segment"), sample_dir, expected.ACTIVITY_PATTERNS
    )
    users_pdf = as_pandas(segmented_df, "user_id")
    patterns_pdf = pd.DataFrame(
        (users_pdf.datelist_int.values[:, None] >> np.arange(31, -1, -1)) & 1
    )

    def compute_inertia(labels):
        return (
            (patterns_pdf - patterns_pdf.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert set(users_pdf.segment) == set(range(segments.NUM_SEGMENTS))
    assert users_pdf.groupby("datelist_int").segment.nunique().max() == 1
    assert compute_inertia(users_pdf.segment.values) <= 0.95 * compute_inertia(
        (patterns_pdf.sum(axis=1) - 1) // 4
    )

    profiles_pdf = as_pandas(
        warehouse.table(segments.SEGMENT_PROFILES).read(), "segment"
    )
    assert profiles_pdf.users.to_dict() == users_pdf.segment.value_counts().to_dict()
    assert np.allclose(
        list(profiles_pdf.mean_pattern),
        patterns_pdf.groupby(users_pdf.segment.values).mean(),
    )


def test_assigns_one_segment_per_pattern_when_fewer_patterns_than_segments(frame):
    users_df = frame(
        "user_id string, datelist_int bigint", [("a", 1), ("b", 1), ("c", 2**31)]
    )
    segment_by_user = {
        row.user_id: row.segment for row in segments.assign_segments(users_df).collect()
    }
    assert segment_by_user["a"] == segment_by_user["b"] != segment_by_user["c"]


def test_return_and_forecast_models_train_on_full_history(hit_log, warehouse):
    hits_df = hit_log(
        *(make_web_event(1, jan(day), host="old") for day in range(-400, -340)),
        make_web_event(2, CUTOFF)
    )
    assert predict_returns(
        user_lists(hits_df), warehouse
    ).first().probability != pytest.approx(0.5)
    assert forecast.forecast_week(
        hits_df, CUTOFF
    ).first().forecast_hits != pytest.approx(1 / 7)
