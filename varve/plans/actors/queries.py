"""Actor jobs and reports, each run end to end from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from varve.plans.actors import jobs, model
from varve.session import run_concurrently
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse

LATEST_YEAR = 2022

# Credits have no arrival timestamp, so a SQL predicate selects which to treat as late-arriving.
LOW_VOTE_FILTER = "votes IS NULL OR votes < 50"


def actor_year_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect each actor's films per year, with the average rating and quality class."""
    return model.aggregate_yearly_films(_read_credits(spark, source_dir))


def actors_yearly_load(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    table_dir: str | None = None,
) -> DataFrame:
    """Load the previous year, then load ``year`` incrementally and return its snapshot."""
    actors = jobs.build_actors_load(
        _read_credits(spark, source_dir), Warehouse(spark, table_dir)
    )
    actors.load(year - 1)
    actors.load(year)
    return actors.table.read([year])


def actors_cumulative_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill all yearly actor snapshots through ``year`` in one job and return them."""
    actors = jobs.build_actors_load(
        _read_credits(spark, source_dir), Warehouse(spark, table_dir)
    )
    actors.backfill(model.FIRST_YEAR, year)
    return actors.table.read()


def actor_change_streaks(
    spark: SparkSession, source_dir: str, *, year: int = LATEST_YEAR - 1
) -> DataFrame:
    """Flag the years in which an actor's class or active status changes and assign streak IDs."""
    states = model.build_yearly_states(_read_credits(spark, source_dir), year)
    return model.HISTORY.change_streaks(
        states.selectExpr("actorid", "current_year", "quality_class", "is_active")
    )


def actors_scd_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR - 1,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill the full SCD Type 2 actor history as of ``year`` in one job and return it."""
    history = jobs.build_history_load(
        _read_credits(spark, source_dir), Warehouse(spark, table_dir)
    )
    history.backfill(year)
    return history.table.read([year])


def actors_scd_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    table_dir: str | None = None,
) -> DataFrame:
    """Merge a year's stored snapshot into the SCD history and return the new version."""
    credits = _read_credits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    actors = jobs.build_actors_load(credits, warehouse)
    history = jobs.build_history_load(credits, warehouse)
    run_concurrently(
        spark, lambda: history.backfill(year - 1), lambda: actors.load(year)
    )
    history.load(year)
    return history.table.read([year])


def actors_scd_restatement(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    late: str = LOW_VOTE_FILTER,
    table_dir: str | None = None,
) -> DataFrame:
    """Restate a history loaded without the late-arriving credits and return the changed rows."""
    credits = _read_credits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    jobs.build_history_load(
        credits.filter(f"({late}) IS NOT TRUE"), warehouse
    ).backfill(year)
    return jobs.build_history_load(credits, warehouse).restate(
        credits.filter(late), year
    )


def actors_cumulative_restatement(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    late: str = LOW_VOTE_FILTER,
    table_dir: str | None = None,
) -> DataFrame:
    """Restate a snapshot loaded without the late-arriving credits so later loads include them."""
    credits = _read_credits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    jobs.build_actors_load(credits.filter(f"({late}) IS NOT TRUE"), warehouse).load(
        year
    )
    actors = jobs.build_actors_load(credits, warehouse)
    actors.restate(model.entries(credits.filter(late)))
    return actors.table.read([year])


def actors_scd_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    table_dir: str | None = None,
) -> DataFrame:
    """Reconcile an incrementally merged history against the stored snapshots for each year."""
    credits = _read_credits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    actors = jobs.build_actors_load(credits, warehouse)
    history = jobs.build_history_load(credits, warehouse)
    history.backfill(year - 1)
    actors.backfill(model.FIRST_YEAR, year)
    history.load(year)
    return model.HISTORY.reconcile(history.table.read([year]), actors.table.read())


def actor_dimension_rollback(
    spark: SparkSession,
    source_dir: str,
    *,
    loaded_year: int = LATEST_YEAR,
    year: int = LATEST_YEAR - 1,
    table_dir: str | None = None,
) -> DataFrame:
    """Load both actor tables, roll back to ``year`` and report how each history row changed."""
    credits = _read_credits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    jobs.build_history_load(credits, warehouse).backfill(loaded_year)
    jobs.build_actors_load(credits, warehouse).backfill(model.FIRST_YEAR, loaded_year)
    return jobs.roll_back(warehouse, year)


def actor_dimension_catch_up(
    spark: SparkSession,
    source_dir: str,
    *,
    start_year: int = LATEST_YEAR - 2,
    year: int = LATEST_YEAR,
    table_dir: str | None = None,
) -> DataFrame:
    """Catch up and summarize both actor tables, simulating an interruption between writes."""
    credits = _read_credits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    jobs.catch_up(credits, warehouse, start_year)
    jobs.catch_up(credits, warehouse, year, max_loads=1)
    jobs.catch_up(credits, warehouse, year)
    return jobs.stored_years_report(warehouse)


def actor_class_before_release(
    spark: SparkSession, source_dir: str, *, year: int = LATEST_YEAR
) -> DataFrame:
    """Look up each actor's state in the SCD history as of the year before each film's release."""
    credits = _read_credits(spark, source_dir)
    return model.join_prior_year_state(credits, model.history(credits, year))


def actor_class_transitions(
    spark: SparkSession, source_dir: str, *, year: int = LATEST_YEAR
) -> DataFrame:
    """Count actors per year for each transition in quality class and active status."""
    return model.count_class_transitions(
        model.build_yearly_states(_read_credits(spark, source_dir), year)
    )


def _read_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "actor_films")
