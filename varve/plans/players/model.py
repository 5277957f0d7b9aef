"""Player table specs and the transformations that populate the tables from season rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.tiers import TIERS, assign_tier
from varve.operators.audits import domain_violations
from varve.operators.cumulative import CumulativeDimension
from varve.operators.scd import Type2History
from varve.sources.raw import PLAYER_ATTRIBUTES
from varve.sources.tables import TableSpec

# Exclusive lower bounds on a season's points per game for the star, good and average classes.
POINTS_THRESHOLDS = (20, 15, 10)

DIMENSION = CumulativeDimension(
    key=("player_name",),
    period="current_season",
    attributes=(*PLAYER_ATTRIBUTES, "scoring_class"),
    history="season_stats",
)

HISTORY = Type2History(
    key=("player_name",),
    tracked=("scoring_class", "is_active"),
    period="current_season",
    start="start_season",
    end="end_season",
)

PLAYERS = TableSpec(
    name="players",
    schema={
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "season_stats": "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>",
        "scoring_class": "string",
        "years_since_last_season": "int",
        "current_season": "int",
    },
    key=("player_name", "current_season"),
    partition_by="current_season",
    bucket_by=("player_name",),
    audits={
        "scoring class": partial(
            domain_violations, column="scoring_class", allowed=TIERS
        )
    },
)

PLAYERS_HISTORY = TableSpec(
    name="players_history_scd",
    schema={
        "player_name": "string",
        "scoring_class": "string",
        "is_active": "boolean",
        "start_season": "int",
        "end_season": "int",
        "current_season": "int",
    },
    key=("player_name", "start_season", "current_season"),
    partition_by="current_season",
    audits=PLAYERS.audits,
)


def entries(seasons: DataFrame) -> DataFrame:
    """Transform season rows into input entries for the cumulative dimension."""
    return seasons.withColumn(
        "scoring_class", assign_tier("pts", POINTS_THRESHOLDS)
    ).selectExpr(
        "player_name",
        *DIMENSION.attributes,
        "array(struct(season, gp, pts, reb, ast)) AS season_stats",
        "season AS current_season",
    )


def with_idle_years(snapshots: DataFrame) -> DataFrame:
    """Add the number of years since each player's last active season."""
    idle_years = F.expr("current_season - element_at(season_stats, -1).season")
    return snapshots.withColumn("years_since_last_season", idle_years)


def history(seasons: DataFrame, season: int) -> DataFrame:
    """Build the SCD Type 2 history of scoring class and active status as of a season."""
    return HISTORY.backfill(DIMENSION.turning_points(entries(seasons), season), season)


def rank_scoring_growth(snapshot: DataFrame, scoring_class: str = "star") -> DataFrame:
    """Rank players in a scoring class by the ratio of latest to first-season points per game.

    A first-season value of 0 is treated as 1 to avoid division by zero.
    """
    first_pts = "season_stats[0].pts"
    last_pts = "element_at(season_stats, -1).pts"
    return (
        snapshot.filter(F.col("scoring_class") == scoring_class)
        .selectExpr(
            "player_name",
            f"{last_pts} / if({first_pts} = 0, 1D, {first_pts}) AS growth_ratio",
        )
        .orderBy(F.desc_nulls_first("growth_ratio"), "player_name")
    )
