"""Link counts and connected components for similar items, without materialising all pairs.

Exact duplicates collapse into one ``node`` with a ``copies`` count. Candidate matches share a
``group``. A task compares them and emits only each node's link count and one spanning edge, so the
output stays linear even for a complete graph.

A large group is split into blocks, and each pair of blocks forms a tile handled by one task. Nodes
that are known to be pairwise linked, because all are close to the same centre, share a ``clique``.
They are counted instead of compared, which keeps the work linear for huge near-duplicate groups.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import Batches, Columns, map_batches, map_groups, run_bounds
from varve.operators.components import component_roots
from varve.operators.joins import join_lookup, join_small_lookup
from varve.sources.scratch import Materializer, materialize

Pairs = tuple[np.ndarray, np.ndarray]

PairComparator = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Pairs]
"""Takes a tile and its left and right row indices, and returns the linked (left, right) pairs."""

# Sample size for estimating the centre or density of a large group.
SAMPLED_MEMBERS = 32

EDGES_PER_TASK = 1_000_000

_BOTH_SIDES, _LEFT, _RIGHT = 0, 1, 2


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit content hash, wide enough that collisions are negligible in practice."""
    halves = (F.xxhash64(F.lit(half), *cols).alias(half) for half in ("high", "low"))
    return F.struct(*halves)


def collapse_exact_duplicates(items: DataFrame) -> DataFrame:
    """Deduplicate items into one node per ``digest``. Materialise the result for stable node ids."""
    content_cols = (
        F.first(name).alias(name)
        for name in items.columns
        if name not in ("id", "digest")
    )
    return (
        items.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.expr("min(id) AS first_id"), F.expr("count(*) AS copies"), *content_cols)
        .withColumn("node", F.monotonically_increasing_id())
    )


def is_sampled(size: str) -> Column:
    """Return a filter that samples about ``SAMPLED_MEMBERS`` nodes, given the group size column."""
    return F.pmod(F.xxhash64("node"), size) < SAMPLED_MEMBERS


def compare_groups(
    members: DataFrame, compare: PairComparator, store: Materializer
) -> DataFrame:
    """Compare each group tile by tile, returning rows of ``node``, ``links`` and ``root``.

    ``members`` needs ``group``, ``node``, ``copies``, ``clique``, any columns ``compare`` reads, and
    ``load``, the fraction of a block that the node occupies. Links within a clique are excluded.
    """
    cliques = members.groupBy("group", "clique").agg(F.expr("sum(load) AS load"))
    clique_load_expr = "if(clique IS NULL, 0, load)"
    block_layouts = (
        cliques.groupBy("group")
        .agg(
            F.expr(f"max_by(clique, {clique_load_expr}) AS main_clique"),
            F.expr(f"ceil(max({clique_load_expr})) AS main_blocks"),
            F.expr(f"ceil(sum(load) - max({clique_load_expr})) AS other_blocks"),
            F.expr("sum(load) > 2 AS is_split"),
        )
        .filter("is_split")
    )
    # The main clique's blocks are numbered last and paired only with blocks outside it. An unsplit
    # group has only block 0.
    block_expr = (
        "if(in_main, other_blocks + pmod(lot, main_blocks), pmod(lot, other_blocks))"
    )
    partners_expr = "ifnull(other_blocks + if(in_main, 0, main_blocks), 1)"
    side_expr = (
        f"if(block = partner, {_BOTH_SIDES}, if(block < partner, {_LEFT}, {_RIGHT}))"
    )
    tiles = (
        join_small_lookup(members, store(block_layouts), ["group"], "left")
        .selectExpr("*", "clique = main_clique AS in_main", "hash(node) AS lot")
        .selectExpr(
            "*", f"zeroifnull({block_expr}) AS block", f"{partners_expr} AS partners"
        )
        .filter("partners > 0")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
            f"{side_expr} AS side",
            *(name for name in members.columns if name not in ("group", "load")),
        )
    )
    kernel = partial(_compare_tiles, compare=compare)
    return map_groups(tiles, "tile", kernel, "node bigint, links bigint, root bigint")


def clique_links(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``links`` and ``root`` for the links implied by ``clique`` membership."""
    members = nodes.filter("clique IS NOT NULL").select("clique", "node", "copies")
    cliques = members.groupBy("clique").agg(
        F.expr("sum(copies) AS size"), F.expr("min(node) AS root")
    )
    joined = join_lookup(members, cliques, ["clique"])
    return joined.selectExpr("node", "size - copies AS links", "root")


def classes(
    items: DataFrame, nodes: DataFrame, node_links: DataFrame, store: Materializer
) -> DataFrame:
    """Return each item's ``id``, ``digest``, ``n_links`` and ``class_id`` (its component's min id).

    The result is materialised for the rest of the application and no longer depends on its inputs.
    """
    node_links = store(node_links)
    edges = node_links.filter("root < node").selectExpr("node AS high", "root AS low")
    roots = star_edges(edges, store).selectExpr(
        "high AS node", "low AS root", "0L AS links"
    )
    node_totals = (
        node_links.unionByName(roots)
        .groupBy("node")
        .agg(F.expr("sum(links) AS links"), F.expr("min(root) AS root"))
    )
    linked_nodes = store(
        nodes.join(node_totals, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(root, node) AS root",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    class_ids = linked_nodes.groupBy("root").agg(F.expr("min(first_id) AS class_id"))
    labelled_nodes = join_lookup(linked_nodes, class_ids, ["root"])
    return materialize(
        items.join(labelled_nodes, "digest", "left").selectExpr(
            "id",
            "digest",
            "zeroifnull(n_links) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )
    )


def star_edges(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``high`` node of materialised edges to ``low``, the minimum node in its component.

    Each task first contracts its own edges locally, so few distributed passes are needed.
    """

    def coalesce_batches(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, buffer)) >= EDGES_PER_TASK:
                yield pa.concat_batches(buffer)
                buffer.clear()
            buffer.append(batch)
        if buffer:
            yield pa.concat_batches(buffer)

    def contract_edges(batch: pa.RecordBatch) -> Columns:
        nodes, endpoints = np.unique(
            [batch[name] for name in ("high", "low")], return_inverse=True
        )
        return {"high": nodes, "low": propagate_min_labels(nodes, *endpoints)}

    coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    contracted = map_batches(
        coalesced, contract_edges, "high bigint, low bigint", coalesce_batches
    )
    return component_roots(contracted.filter("high != low"), store)


def propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each index's connected component, given (left, right) edges."""
    sort_order = np.argsort(labels)
    ranks = np.argsort(sort_order)
    roots = np.arange(len(labels))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return labels[sort_order[roots[ranks]]]


def _compare_tiles(tiles: pa.RecordBatch, compare: PairComparator) -> Columns:
    sides, nodes, copies = (
        tiles[name].to_numpy() for name in ("side", "node", "copies")
    )
    in_clique = tiles["clique"].is_valid().to_numpy(zero_copy_only=False)
    cliques = tiles["clique"].fill_null(0).to_numpy()
    n_links = np.zeros(len(tiles), np.int64)
    roots = nodes.copy()
    for start, end in pairwise(run_bounds(tiles["tile"].to_numpy()).tolist()):
        if end - start == 1:
            continue
        tile, side = slice(start, end), sides[start:end]
        left, right = compare(
            tiles[tile], *(np.flatnonzero(side != s) for s in (_RIGHT, _LEFT))
        )
        same_clique = in_clique[tile][left] & in_clique[tile][right]
        same_clique &= cliques[tile][left] == cliques[tile][right]
        is_new_pair = ~same_clique & ((left < right) | (side[0] != _BOTH_SIDES))
        if is_new_pair.any():
            left = left[is_new_pair]
            right = right[is_new_pair]
            np.add.at(n_links[tile], left, copies[tile][right])
            np.add.at(n_links[tile], right, copies[tile][left])
            roots[tile] = propagate_min_labels(nodes[tile], left, right)
    return {
        "node": nodes[n_links > 0],
        "links": n_links[n_links > 0],
        "root": roots[n_links > 0],
    }
