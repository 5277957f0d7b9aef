"""Warehouse reports. They read only the snapshots they need and never modify the tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.plans.activity import model as activity
from varve.plans.games import model as games
from varve.plans.periodic import read_snapshot
from varve.plans.players import model as players
from varve.session import map_concurrently
from varve.sources.tables import Warehouse


@dataclass(frozen=True)
class Reports:
    """Warehouse reports. Set ``player_name`` to filter the basketball reports to one player."""

    warehouse: Warehouse
    player_name: str | None = None

    def activity_flags(self, day: date) -> DataFrame:
        """Flag each user as active on a loaded day, in the trailing week and month to date."""
        snapshot_df = read_snapshot(self.warehouse.table(activity.USERS_CUMULATED), day)
        return activity.snapshot_flags(snapshot_df, days=day.day)

    def star_growth(self, season: int) -> DataFrame:
        """Compare latest-season to first-season points for the star players of a loaded season."""
        snapshot_df = read_snapshot(self.warehouse.table(players.PLAYERS), season)
        return players.rank_scoring_growth(self._of_player(snapshot_df, "player_name"))

    def home_away_rollup(self) -> DataFrame:
        """Aggregate each player's games, points and absences by home and away."""
        return games.home_away_rollup(self._facts())

    def facts_with_teams(self) -> DataFrame:
        """Join the game facts to the teams dimension."""
        return games.join_teams(self._facts(), self.warehouse.table(games.TEAMS).read())

    def write(self, path: str, day: date, season: int) -> None:
        """Write all four reports to new Parquet folders under ``path``."""
        reports = {
            "activity_flags": self.activity_flags(day),
            "star_growth": self.star_growth(season),
            "home_away_rollup": self.home_away_rollup(),
            "facts_with_teams": self.facts_with_teams(),
        }
        spark = self.warehouse.spark
        map_concurrently(
            spark, lambda name: reports[name].write.parquet(f"{path}/{name}"), reports
        )

    def key_figures(self, days: list[date], seasons: list[int]) -> DataFrame:
        """Return key metrics, with one ``value`` per ``report``, ``slice`` and ``subject``."""
        venue = "if(dim_is_playing_at_home, 'home', if(NOT dim_is_playing_at_home, 'away', NULL))"
        metrics_df = self.home_away_rollup().selectExpr(
            "'bail_pct' AS report",
            f"{venue} AS slice",
            "dim_player_name AS subject",
            "bail_pct AS value",
        )
        for day in days:
            days_active = "double(length(replace(activity_bitmap, '0')))"
            columns = "'active_days'", f"'{day}'", "user_id", days_active
            metrics_df = metrics_df.union(self.activity_flags(day).selectExpr(*columns))
        for season in seasons:
            columns = "'growth_ratio'", f"'{season}'", "player_name", "growth_ratio"
            metrics_df = metrics_df.union(self.star_growth(season).selectExpr(*columns))
        return metrics_df

    def _facts(self) -> DataFrame:
        return self._of_player(
            self.warehouse.table(games.GAME_FACTS).read(), "dim_player_name"
        )

    def _of_player(self, df: DataFrame, name_column: str) -> DataFrame:
        return (
            df
            if self.player_name is None
            else df.filter(F.col(name_column) == self.player_name)
        )
