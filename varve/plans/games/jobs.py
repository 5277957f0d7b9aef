"""Load job for the game fact table."""

from pyspark.sql import DataFrame

from varve.plans.games import model
from varve.session import run_concurrently
from varve.sources.scratch import materialized
from varve.sources.tables import Warehouse


def load_facts(details: DataFrame, games: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the fact table and its quarantine table from a single pass over the game details."""
    with materialized(
        model.build_candidates_from_sources(details, games)
    ) as candidates:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(model.GAME_FACTS).replace(
                model.filter_valid_facts(candidates)
            ),
            lambda: warehouse.table(model.REJECTED_FACTS).replace(
                model.rejected(candidates)
            ),
        )
