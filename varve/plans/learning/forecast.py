"""Seven-day forecast of daily hits per host, using a single model for all hosts.

The regression uses a square-root transform. This stabilises the variance across small and large
hosts, and the squared prediction approximates the median, which minimises absolute error.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import date_sql
from varve.plans.hits import filter_through_day, filter_visits
from varve.sources.scratch import materialize
from varve.sources.tables import TableSpec

DAYS_PER_WEEK = 7
HISTORY_DAYS = 4 * DAYS_PER_WEEK

HOST_FORECASTS = TableSpec(
    name="host_hit_forecasts",
    schema={
        "host": "string",
        "day": "date",
        "actual_hits": "bigint",
        "baseline_hits": "bigint",
        "forecast_hits": "double",
        "made_on": "date",
    },
    key=("host", "day", "made_on"),
    partition_by="made_on",
)


def forecast_week(hits: DataFrame, as_of: date) -> DataFrame:
    """Forecast the seven days after ``as_of`` for each host with a visit in the last four weeks.

    The model trains on all earlier weeks. With no training data, it falls back to the host's mean
    over the last week. Actual hits and a previous-week baseline are included for comparison.
    """
    examples = _build_examples(materialize(_build_time_series(hits, as_of)))
    train_df = examples.filter("weeks_back > 0")
    inference_df = examples.filter("weeks_back = 0")
    if train_df.isEmpty():
        predictions = inference_df.selectExpr("*", "sqrt(last_week) AS prediction")
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(inference_df)
        )
    return predictions.selectExpr(
        "host",
        f"date_add({date_sql(as_of)}, ahead) AS day",
        "actual_hits",
        "baseline_hits",
        "pow(greatest(prediction, 0), 2) AS forecast_hits",
        f"{date_sql(as_of)} AS made_on",
    )


def _build_time_series(hits: DataFrame, as_of: date) -> DataFrame:
    """Build an array of daily hit counts per host and weekly forecast origin up to ``as_of``.

    Origins are derived from observed dates, so a hit with a bad timestamp adds only five rows.
    """
    min_offset = 1 - HISTORY_DAYS
    max_offset = DAYS_PER_WEEK
    daily_counts = (
        filter_visits(filter_through_day(hits, as_of + timedelta(days=max_offset)))
        .groupBy("host", F.expr(f"datediff(day, {date_sql(as_of)}) AS offset"))
        .count()
    )
    max_weeks_back_sql = f"int(({max_offset} - offset) DIV {DAYS_PER_WEEK})"
    origins_sql = f"sequence(greatest({max_weeks_back_sql} - {HISTORY_DAYS // DAYS_PER_WEEK}, 0), {max_weeks_back_sql})"
    by_offset_sql = f"map_from_entries(collect_list(struct(offset + weeks_back * {DAYS_PER_WEEK}, count)))"
    series_sql = ", ".join(
        f"coalesce(by_offset[{offset}], 0)"
        for offset in range(min_offset, max_offset + 1)
    )
    return (
        daily_counts.selectExpr("*", f"explode({origins_sql}) AS weeks_back")
        .groupBy("host", "weeks_back")
        .agg(F.expr(f"{by_offset_sql} AS by_offset"))
        .selectExpr("host", "weeks_back", f"array({series_sql}) AS series")
    )


def _build_examples(series: DataFrame) -> DataFrame:
    """Split each series at its origin and build features and a label for each forecast day."""
    examples = (
        series.selectExpr(
            "host",
            "weeks_back",
            f"slice(series, 1, {HISTORY_DAYS}) AS history",
            f"slice(series, {HISTORY_DAYS + 1}, {DAYS_PER_WEEK}) AS outcome",
        )
        .filter("array_max(history) > 0")
        .selectExpr(
            "*",
            f"{_mean_sql(range(HISTORY_DAYS))} AS level",
            f"{_mean_sql(range(HISTORY_DAYS - DAYS_PER_WEEK, HISTORY_DAYS))} AS last_week",
            f"size(array_remove(history, 0L)) / {HISTORY_DAYS} AS active_share",
        )
        .selectExpr("*", "posexplode(outcome) AS (step, actual_hits)")
    )
    weekday_mean_sql = _mean_sql(
        [f"{week_start} + step" for week_start in range(0, HISTORY_DAYS, DAYS_PER_WEEK)]
    )
    features_sql = (
        f"array(sqrt(level), sqrt(last_week), sqrt({weekday_mean_sql}), active_share)"
    )
    return examples.withColumns(
        {
            "ahead": F.expr("step + 1"),
            "baseline_hits": F.expr(f"history[{HISTORY_DAYS - DAYS_PER_WEEK} + step]"),
            "label": F.expr("sqrt(actual_hits)"),
            "features": array_to_vector(F.expr(features_sql)),
        }
    )


def _mean_sql(offsets) -> str:
    return (
        f"({' + '.join(f'history[{offset}]' for offset in offsets)}) / {len(offsets)}"
    )
