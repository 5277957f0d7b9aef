"""Builders for small test inputs."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.operators.conform import to_ddl
from varve.sources.raw import SCHEMAS


def frame(spark: SparkSession, columns: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    schema = StructType.fromDDL(columns)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def source(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of the named raw source."""
    return frame(spark, to_ddl(SCHEMAS[name]), rows)


def jan(day: int) -> date:
    """Return a date in January 2023; days outside 1 to 31 roll over into the surrounding months."""
    return date(2023, 1, 1) + timedelta(days=day - 1)


def make_web_event(
    user_id, day, host="a.example", device=None, days_late=0, url="/"
) -> dict:
    """Build a web event at noon on ``day``, or with a null event time if ``day`` is None."""
    noon = datetime.combine(day or jan(1), time(12))
    return {
        "user_id": None if user_id is None else Decimal(user_id),
        "device_id": None if device is None else Decimal(device),
        "host": host,
        "event_time": noon if day else None,
        "url": url,
        "received_at": noon + timedelta(days=days_late),
    }


def make_film_credit(actor_id, film_id, year, rating, actor="A. Actor") -> dict:
    """Build a film credit record."""
    return {
        "actorid": actor_id,
        "filmid": film_id,
        "year": year,
        "rating": rating,
        "actor": actor,
    }


def make_box_score(game, player, team=1, **columns) -> dict:
    """Build a box score record."""
    return {"game_id": game, "team_id": team, "player_id": player, **columns}
