"""The raw source tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators.conform import Schema, to_ddl
from varve.sources.folders import Folder

# By default, a stream processes its backlog in 256 GiB micro-batches, oldest files first.
BATCH_BYTES = 256 * 2**30

# Box score counting statistics, in column order.
BOX_SCORE_MEASURES = tuple(
    "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()
)

# Player-level attributes, as opposed to per-season statistics, in column order.
PLAYER_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

SCHEMAS: dict[str, Schema] = {
    "web_events": {
        "user_id": "decimal(20,0)",
        "device_id": "decimal(20,0)",
        "host": "string",
        "event_time": "timestamp_ntz",
        "url": "string",
        "received_at": "timestamp_ntz",
    },
    "devices": {"device_id": "decimal(20,0)", "browser_type": "string"},
    "actor_films": {
        "actor": "string",
        "actorid": "string",
        "film": "string",
        "year": "int",
        "votes": "int",
        "rating": "float",
        "filmid": "string",
    },
    "player_seasons": {
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "season": "int",
        "gp": "int",
        "pts": "float",
        "reb": "float",
        "ast": "float",
    },
    "game_details": {
        "game_id": "bigint",
        "team_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "comment": "string",
        "min": "string",
        **dict.fromkeys(BOX_SCORE_MEASURES, "int"),
    },
    "games": {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
    },
    "teams": {
        "team_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
    },
    "match_headers": {
        "match_id": "string",
        "playlist_id": "string",
        "map_id": "string",
    },
    "match_details": {"match_id": "string", "player_id": "string", "kills": "int"},
    "medals_matches_players": {
        "match_id": "string",
        "player_id": "string",
        "medal_id": "string",
        "medal_count": "int",
    },
    "medals": {"medal_id": "string", "medal_name": "string"},
    "maps": {"map_id": "string", "map_name": "string"},
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        f"{source_dir}/{name}.parquet"
    )


def stream_source(
    spark: SparkSession, landing_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files arriving under ``landing_dir``, using the source's declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name])).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)


def get_source_bytes(spark: SparkSession, source_dir: str, name: str) -> int:
    """Return a source's on-disk size in bytes."""
    return Folder.at(spark, f"{source_dir}/{name}.parquet").size()
