"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic rather than linear in the path length. Neighbourhoods are aggregated with ``min`` and
joined back instead of collected, so nodes may have any degree.

An edge is a row (``high``, ``low``) with high > low.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import join_lookup
from varve.sources.scratch import Materializer, materialize


def component_roots(edges: DataFrame, store: Materializer = materialize) -> DataFrame:
    """Return one edge from each non-root node to its root, the minimum node of its component."""
    edges = store(edges)
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def connected_components(pairs: DataFrame, member: str, link: str) -> DataFrame:
    """Assign each member a ``group_id``: the minimum member reachable through shared links.

    ``pairs`` has one row per member and link, and is read more than once. Null links never match.
    """
    linked = pairs.filter(f"{link} IS NOT NULL")
    groups = linked.groupBy(link).agg(
        F.expr(f"min({member}) AS low"), F.expr("count(*) AS size")
    )
    joined = join_lookup(linked, groups.filter("size > 1"), [link])
    edges = joined.selectExpr(f"{member} AS high", "low").filter("high != low")
    roots = component_roots(edges).withColumnRenamed("high", member)
    members = pairs.select(member).distinct().join(roots, member, "left")
    return members.selectExpr(member, f"coalesce(low, {member}) AS group_id")


def _min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.expr(f"high AS {node}")).agg(F.expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
