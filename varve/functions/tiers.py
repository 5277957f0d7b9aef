"""Classification of a measure into performance tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values for every class column, ordered from best to worst.
TIERS = ("star", "good", "average", "bad")


def assign_tier(measure: str, thresholds: tuple[float, float, float]) -> Column:
    """Return the best tier whose threshold the measure exceeds, else ``bad`` (also for nulls)."""
    *upper_tiers, default_tier = TIERS
    when_clauses = " ".join(
        f"WHEN {measure} > {threshold} THEN '{tier}'"
        for tier, threshold in zip(upper_tiers, thresholds, strict=True)
    )
    return F.expr(f"CASE {when_clauses} ELSE '{default_tier}' END")
