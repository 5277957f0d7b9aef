"""Model of the probability that a recently active user returns within a week."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions import bitmaps
from varve.functions.dates import date_sql
from varve.session import cached
from varve.sources.tables import Warehouse

RETURN_WINDOW_DAYS = 7

# The model's only inputs, all low-cardinality integers, and the features derived from them.
_PROFILE_COLUMNS = (
    "active_days",
    "active_days_of_week",
    "days_since_last",
    "days_since_first",
)
_FEATURES = (
    "ln(active_days)",
    "ln(1 + active_days_of_week)",
    "ln(1 + days_since_last)",
    "ln(1 + days_since_first)",
    "days_since_last * active_days / (1 + days_since_first)",
    "active_days / (7 + days_since_first)",
)


def build_user_profiles(user_activity: DataFrame, cutoffs_sql: str) -> DataFrame:
    """Profile the users active in the 32 days up to each cutoff, and label whether they returned.

    ``cutoffs_sql`` is a SQL expression for an array of dates. Only ``returned`` uses data from
    after the cutoff.
    """
    returned_sql = f"exists(dates_active, day -> datediff(day, cutoff) BETWEEN 1 AND {RETURN_WINDOW_DAYS})"
    tenure_sql = (
        f"least(datediff(cutoff, array_min(dates_active)), {bitmaps.BITMAP_DAYS})"
    )
    return (
        user_activity.selectExpr("*", f"explode({cutoffs_sql}) AS cutoff")
        .withColumn("bits", bitmaps.dates_to_bits("dates_active", "cutoff"))
        .filter("bits != 0")
        .withColumns(
            {
                "active_days": bitmaps.active_days("bits"),
                "active_days_of_week": bitmaps.active_days(
                    "bits", bitmaps.SPANS["weekly"]
                ),
                "days_since_last": F.expr(f"{bitmaps.BITMAP_DAYS} - length(bin(bits))"),
                "days_since_first": F.expr(tenure_sql),
                "returned": F.expr(returned_sql),
            }
        )
    )


def train(user_activity: DataFrame, as_of: date) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on all past weeks whose outcome is known by ``as_of``.

    Identical profiles are aggregated into one weighted example labelled with their return rate, so
    the cost per iteration is independent of the user count. One synthetic user per class acts as a
    weak prior, keeping the fit well defined when there is no history or only one observed class.
    """
    cutoffs_sql = _weekly_cutoffs_sql(as_of)
    observed = build_user_profiles(user_activity, cutoffs_sql).selectExpr(
        *_PROFILE_COLUMNS, "int(returned) AS label"
    )
    prior = user_activity.sparkSession.sql("SELECT 1, 1, 0, 0, explode(array(0, 1))")
    by_profile = observed.union(prior).groupBy(*_PROFILE_COLUMNS)
    weighted_profiles = by_profile.agg(
        F.expr("avg(label) AS label"), F.expr("count(*) AS users")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="users",
        predictionCol="probability",
        regParam=1e-3,
        tol=1e-3,
    )
    with cached(_with_features(weighted_profiles)) as train_df:
        return estimator.fit(train_df)


def save(
    model: GeneralizedLinearRegressionModel, warehouse: Warehouse, as_of: date
) -> str:
    """Save a model in the warehouse without overwriting earlier models, and return its path."""
    path = (warehouse.folder / "user_return_models").new_subfolder(f"{as_of}-").path
    model.save(path)
    return path


def score(user_activity: DataFrame, model_path: str, as_of: date) -> DataFrame:
    """Predict each recently active user's return ``probability`` with the saved model."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    predictions = model.transform(
        _with_features(build_user_profiles(user_activity, f"array({date_sql(as_of)})"))
    )
    return predictions.selectExpr("user_id", "active_days", "returned", "probability")


def _weekly_cutoffs_sql(as_of: date) -> str:
    """Build SQL for the weekly cutoffs before ``as_of`` whose lookback may cover an active day."""
    as_of_sql = date_sql(as_of)
    lookback_weeks = bitmaps.BITMAP_DAYS // RETURN_WINDOW_DAYS
    active_weeks_sql = f"transform(dates_active, day -> int(datediff({as_of_sql}, day) DIV {RETURN_WINDOW_DAYS}))"
    candidate_weeks_sql = f"flatten(transform(array_distinct({active_weeks_sql}), week -> sequence(week - {lookback_weeks}, week)))"
    past_weeks_sql = f"filter(array_distinct({candidate_weeks_sql}), week -> week > 0)"
    return f"transform({past_weeks_sql}, week -> date_sub({as_of_sql}, week * {RETURN_WINDOW_DAYS}))"


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    )
