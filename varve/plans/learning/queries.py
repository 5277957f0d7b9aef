"""ML jobs, each training and applying a model end to end from a source directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import date_sql
from varve.plans.activity.model import activity_bits, user_lists
from varve.plans.hits import LATEST_DAY, read_hits
from varve.plans.learning import forecast, returns, segments
from varve.sources.scratch import materialize
from varve.sources.tables import Warehouse

# Cut off a week before the latest day so predictions can be compared with actual outcomes.
DEFAULT_CUTOFF_DAY = LATEST_DAY - timedelta(weeks=1)


def user_return_prediction(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = DEFAULT_CUTOFF_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Train and save a model of seven-day return probability, and score recently active users."""
    user_activity = materialize(user_lists(read_hits(spark, source_dir)))
    model_path = returns.save(
        returns.train(user_activity, day), Warehouse(spark, table_dir), day
    )
    return returns.score(user_activity, model_path, day)


def host_hits_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = DEFAULT_CUTOFF_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Train on daily hits per host through ``day``, and write a forecast of the next seven days."""
    forecast_table = Warehouse(spark, table_dir).table(forecast.HOST_FORECASTS)
    forecast_table.replace(
        forecast.forecast_week(read_hits(spark, source_dir), day), [day]
    )
    return forecast_table.read([day]).drop("made_on")


def user_activity_segments(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Cluster monthly active users by activity pattern, and write each segment's profile."""
    user_bitmaps = activity_bits(read_hits(spark, source_dir), ["user_id"], day)
    segmented_users = segments.assign_segments(
        materialize(user_bitmaps.filter("datelist_int != 0"))
    )
    profiles = segments.build_segment_profiles(segmented_users).selectExpr(
        "*", f"{date_sql(day)} AS date"
    )
    Warehouse(spark, table_dir).table(segments.SEGMENT_PROFILES).replace(
        profiles, [day]
    )
    return segmented_users
