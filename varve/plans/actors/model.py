"""Actor table specs and the transformations that build them from film credits."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.tiers import TIERS, assign_tier
from varve.operators.audits import domain_violations
from varve.operators.cumulative import CumulativeDimension, collect_items
from varve.operators.joins import join_small_lookup
from varve.operators.scd import Type2History
from varve.sources.tables import TableSpec

# First year of the catalogue; credits with an earlier or null year are excluded.
FIRST_YEAR = 1970

# Exclusive lower bounds on the yearly average rating for the star, good and average classes.
RATING_THRESHOLDS = (8, 7, 6)

DIMENSION = CumulativeDimension(
    key=("actorid",),
    period="current_year",
    attributes=("actorname", "quality_class"),
    history="films",
)

HISTORY = Type2History(
    key=("actorid",),
    tracked=("quality_class", "is_active"),
    labels=("actorname",),
    period="current_year",
    start="start_date",
    end="end_date",
)

_CLASS_AUDIT = {
    "quality class": partial(domain_violations, column="quality_class", allowed=TIERS)
}

ACTORS = TableSpec(
    name="actors",
    schema={
        "actorid": "string",
        "actorname": "string",
        "films": "array<struct<film:string,votes:int,rating:float,filmid:string>>",
        "quality_class": "string",
        "is_active": "boolean",
        "current_year": "int",
    },
    key=("actorid", "current_year"),
    partition_by="current_year",
    bucket_by=("actorid",),
    audits=_CLASS_AUDIT,
)

ACTORS_HISTORY = TableSpec(
    name="actors_history_scd",
    schema={
        "actorid": "string",
        "actorname": "string",
        "quality_class": "string",
        "is_active": "boolean",
        "start_date": "int",
        "end_date": "int",
        "current_year": "int",
    },
    key=("actorid", "start_date", "current_year"),
    partition_by="current_year",
    shard_by=("actorid",),
    audits=_CLASS_AUDIT,
)


def aggregate_yearly_films(credits: DataFrame) -> DataFrame:
    """Return the name, ``films``, average rating and quality class per actor and year."""
    yearly_films = collect_items(
        credits.filter("year IS NOT NULL"),
        group=["actorid", "year"],
        history="films",
        fields=["film", "votes", "rating", "filmid"],
        order_by="filmid",
        aggregates=["min(actor) AS actor", "avg(rating) AS avg_rating"],
    )
    projected = yearly_films.selectExpr(
        "actorid", "year", "actor", "films", "avg_rating"
    )
    return projected.withColumn(
        "quality_class", assign_tier("avg_rating", RATING_THRESHOLDS)
    )


def entries(credits: DataFrame) -> DataFrame:
    """Aggregate credits into the yearly input rows for the cumulative dimension."""
    yearly_films = aggregate_yearly_films(credits.filter(f"year >= {FIRST_YEAR}"))
    return yearly_films.withColumnsRenamed(
        {"year": "current_year", "actor": "actorname"}
    )


def build_yearly_states(credits: DataFrame, end_year: int) -> DataFrame:
    """Build all yearly snapshots without ``films``, so Spark prunes that aggregation."""
    return DIMENSION.snapshots(entries(credits), end_year).drop("films")


def history(credits: DataFrame, year: int) -> DataFrame:
    """Build the SCD Type 2 history as of ``year``."""
    return HISTORY.backfill(DIMENSION.turning_points(entries(credits), year), year)


def rebuild_actor_history(
    existing_history: DataFrame,
    credits: DataFrame,
    affected_actors: DataFrame,
    year: int,
) -> DataFrame:
    """Replace the affected actors' history rows with rows recomputed from all their credits.

    ``affected_actors`` should be materialized because the joins check its size. Other actors'
    credits are filtered out before aggregation.
    """
    affected_credits = join_small_lookup(
        credits, affected_actors, ["actorid"], "left_semi"
    )
    unaffected_rows = join_small_lookup(
        existing_history, affected_actors, ["actorid"], "left_anti"
    )
    return unaffected_rows.unionByName(history(affected_credits, year))


def classify_interval_changes(original: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Classify each history row as kept, shortened or withdrawn in a rebuilt earlier version."""
    join_keys = ["actorid", "quality_class", "is_active", "start_date"]
    before = original.selectExpr(*join_keys, "end_date AS old_end_date")
    return before.join(
        rebuilt.select(*join_keys, "end_date"), join_keys, "left"
    ).selectExpr(
        "*",
        """CASE WHEN end_date IS NULL THEN 'withdrawn'
                WHEN end_date < old_end_date THEN 'shortened'
                ELSE 'kept' END AS change""",
    )


def join_prior_year_state(credits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each credit to its actor's state as of the prior year and that state's start year."""
    lookups = credits.selectExpr(
        "actorid", "filmid", "year", "try_subtract(year, 1) AS prior_year"
    )
    return HISTORY.state_at(lookups, intervals, "prior_year").selectExpr(
        "actorid",
        "filmid",
        "year",
        "quality_class AS prior_quality_class",
        "is_active AS prior_is_active",
        "start_date AS prior_since",
    )


def count_class_transitions(states: DataFrame) -> DataFrame:
    """Count actors per year and state transition, labelled as new, unchanged or changed."""
    transitions = HISTORY.change_streaks(states).selectExpr(
        "current_year",
        "previous_quality_class AS from_class",
        "previous_is_active AS from_active",
        "quality_class AS to_class",
        "is_active AS to_active",
        """CASE WHEN previous_is_active IS NULL THEN 'new'
                WHEN change_indicator = 0 THEN 'unchanged'
                ELSE 'changed' END AS change""",
    )
    return transitions.groupBy(*transitions.columns).agg(F.expr("count(*) AS actors"))
