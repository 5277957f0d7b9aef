"""Generate candidate pairs for a set similarity join with the Chosen Path algorithm.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
A set's tokens are the (position, value) pairs of its MinHash sketch. A bucket samples
``1 / threshold`` positions on average and splits into one child bucket per token at those
positions. A pair at the threshold is therefore expected to collide in one child bucket, while less
similar pairs are progressively pruned.

Spark distributes the first splits and keeps splitting buckets that are too large for one task.
Tasks finish the recursion locally and compare all pairs of sketches in the small leaf buckets.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.links import SAMPLED_MEMBERS, Pairs, is_sampled, propagate_min_labels
from varve.llm.shingles import SKETCH_TOKENS, SKETCH_TYPE
from varve.llm.tasks import Columns, map_batches, map_groups, run_bounds
from varve.llm.words import expand, splitmix64_mix
from varve.operators.joins import join_small_lookup
from varve.sources.scratch import Materializer

# Number of tokens added to each path between shuffles.
LEVELS_PER_PASS = 3

# Search depth assumed when planning the initial runs. More are added only if a bucket goes deeper.
PLANNED_DEPTH = 12

# Bucket sizes are estimated by sampling. A bucket at the task limit yields about this many rows.
SAMPLED_PER_TASK = 64

# Above this fraction of similar pairs, splitting a large bucket would only duplicate it.
DENSE_BUCKET_THRESHOLD = 0.25

# Fraction of the false negative budget (1 - recall) allocated to sketch comparison.
SKETCH_LOSS = 0.1


@dataclass(frozen=True)
class ChosenPaths:
    """Link pairs at or above the similarity ``threshold`` with probability at least ``recall``."""

    threshold: float
    recall: float
    small_bucket: int
    task_bucket: int

    def candidate_edges(self, nodes: DataFrame, materialize: Materializer) -> DataFrame:
        """Return materialized edges (``high``, ``low``) between nodes with a similar ``sketch``."""
        sketches = nodes.select("node", "sketch")
        edges = []
        completed_runs = 0
        depth = PLANNED_DEPTH
        # Entry k is the probability that a threshold pair matches on k tokens and is still missed.
        miss_probs = self._agreement
        while miss_probs.sum() > 1 - self.recall:
            run_miss_probs = 1 - self._survival(depth)
            num_runs = next(
                n for n in count(1) if miss_probs @ run_miss_probs**n <= 1 - self.recall
            )
            edges.append(
                materialize(
                    self._run(
                        sketches,
                        range(completed_runs, completed_runs + num_runs),
                        materialize,
                    )
                )
            )
            [depth] = (
                edges[-1].selectExpr(f"ifnull(max(depth), {LEVELS_PER_PASS})").first()
            )
            miss_probs = miss_probs * (1 - self._survival(depth)) ** num_runs
            completed_runs += num_runs
        return reduce(DataFrame.union, edges).filter("high != low").drop("depth")

    def _run(
        self, sketches: DataFrame, run_ids: range, materialize: Materializer
    ) -> DataFrame:
        """Execute several runs in parallel and return their edges with the search ``depth``."""
        edges, task_buckets = [], []
        roots = splitmix64_mix(np.array(run_ids, np.uint64) + 1).view(np.int64)
        frontier = sketches.withColumn("paths", F.lit(roots))
        for depth in count(LEVELS_PER_PASS, LEVELS_PER_PASS):
            members = self._split(frontier).withColumn("depth", F.lit(depth))
            oversized = materialize(self._oversized(frontier))
            if oversized.isEmpty():
                task_buckets.append(members)
                break
            task_buckets.append(
                join_small_lookup(members, oversized, ["path"], "left_anti")
            )
            large_buckets = materialize(join_small_lookup(members, oversized, ["path"]))
            sampled = (
                large_buckets.filter(is_sampled("size"))
                .select("path", "node")
                .join(sketches, "node")
            )
            dense_paths = materialize(
                map_groups(sampled, "path", self._dense_paths, "path bigint")
            )
            edge_exprs = (
                "greatest(node, anchor) AS high",
                "least(node, anchor) AS low",
                "depth",
            )
            edges.append(
                large_buckets.join(dense_paths, "path", "left_semi").selectExpr(
                    *edge_exprs
                )
            )
            sparse_buckets = large_buckets.join(dense_paths, "path", "left_anti")
            if sparse_buckets.isEmpty():
                break
            active_paths = sparse_buckets.groupBy("node").agg(
                F.expr("collect_list(path) AS paths")
            )
            frontier = materialize(active_paths.join(sketches, "node"))

        # Most nodes are in singleton buckets, so filter them out before joining the sketches.
        size_expr = "count(*) OVER (PARTITION BY path) AS size"
        non_singletons = (
            reduce(DataFrame.union, task_buckets)
            .selectExpr("*", size_expr)
            .filter("size > 1")
        )
        candidates = non_singletons.drop("size").join(sketches, "node")
        local_edges = map_groups(
            candidates, "path", self._search, "high bigint, low bigint, depth int"
        )
        return reduce(DataFrame.union, edges, local_edges)

    def _split(self, frontier: DataFrame) -> DataFrame:
        """Extend each node's ``paths`` and return one row per node and resulting bucket."""

        def extend_paths(batch: pa.RecordBatch) -> Columns:
            rows, _ = expand(batch["paths"].value_lengths().to_numpy())
            sketches = _sketches(batch)
            paths = batch["paths"].flatten().to_numpy()
            for _ in range(LEVELS_PER_PASS):
                rows, paths = self._branch(sketches, rows, paths)
            return {"path": paths, "node": batch["node"].take(rows)}

        return map_batches(frontier, extend_paths, "path bigint, node bigint")

    def _oversized(self, frontier: DataFrame) -> DataFrame:
        """Estimate which buckets from the next split will be too large for a task."""
        sample_modulus = max(1, self.task_bucket // SAMPLED_PER_TASK)
        return (
            self._split(frontier.filter(f"pmod(hash(node), {sample_modulus}) = 0"))
            .groupBy("path")
            .agg(
                F.expr(f"count(*) * {sample_modulus} AS size"),
                F.expr("min(node) AS anchor"),
            )
            .filter(f"size > {self.task_bucket}")
        )

    def _search(self, buckets: pa.RecordBatch) -> Columns:
        """Split buckets until small or dense, then link each node to its component's minimum ID."""
        nodes, node_indices = np.unique(buckets["node"].to_numpy(), return_inverse=True)
        sketches = _sketches(buckets)
        node_hashes = splitmix64_mix(nodes.view(np.uint64))[node_indices]
        rows = np.arange(len(buckets))
        paths = buckets["path"].to_numpy()
        pairs = []
        for depth in count(buckets["depth"].to_numpy().max()):
            sort_order = np.lexsort([node_hashes[rows], paths])
            rows, paths = rows[sort_order], paths[sort_order]
            sizes = np.diff(run_bounds(paths))
            bucket_ids, offsets = expand(sizes)
            is_small = (sizes <= self.small_bucket)[bucket_ids]
            compared = np.flatnonzero(is_small | (offsets < SAMPLED_MEMBERS))
            similar_pairs = self._similar_pairs(
                sketches[rows[compared]], paths[compared]
            )
            is_dense = _flag_dense_buckets(paths[compared], similar_pairs)[bucket_ids]
            dense_indices = np.flatnonzero(is_dense & ~is_small)
            pairs.append(rows[compared[np.stack(similar_pairs)]])
            pairs.append(
                rows[np.stack([dense_indices, dense_indices - offsets[dense_indices]])]
            )
            if not (needs_split := ~is_small & ~is_dense).any():
                break
            rows, paths = self._branch(sketches, rows[needs_split], paths[needs_split])
        min_labels = propagate_min_labels(nodes, *node_indices[np.hstack(pairs)])
        return {"high": nodes, "low": min_labels, "depth": np.full(len(nodes), depth)}

    def _branch(
        self, sketches: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend paths one level, seeding by path so bucket members sample the same positions."""
        paths = paths.view(np.uint64)
        parent, branch = expand((1 / self.threshold + paths / 2.0**64).astype(np.int64))
        branch_hashes = splitmix64_mix(paths[parent] + branch.view(np.uint64))
        tokens = sketches[rows[parent], branch_hashes % SKETCH_TOKENS]
        return rows[parent], splitmix64_mix(branch_hashes + tokens).view(np.int64)

    def _similar_pairs(self, sketches: np.ndarray, paths: np.ndarray) -> Pairs:
        """Return the similar pairs in each bucket, comparing sketches at increasing row offsets."""
        bucket_ends = np.searchsorted(paths, paths, "right")
        left = np.arange(len(paths))
        left_indices, right_indices = [], []
        for offset in count(1):
            left = left[left + offset < bucket_ends[left]]
            match_counts = np.count_nonzero(
                sketches[left] == sketches[left + offset], axis=1
            )
            left_indices.append(left[match_counts >= self._min_agreeing])
            right_indices.append(left_indices[-1] + offset)
            if not len(left):
                return np.concatenate(left_indices), np.concatenate(right_indices)

    def _dense_paths(self, samples: pa.RecordBatch) -> Columns:
        paths = samples["path"].to_numpy()
        is_dense = _flag_dense_buckets(
            paths, self._similar_pairs(_sketches(samples), paths)
        )
        return {"path": paths[run_bounds(paths)[:-1]][is_dense]}

    @cached_property
    def _agreement(self) -> np.ndarray:
        """Binomial distribution of the matching token count for two sketches at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def _min_agreeing(self) -> int:
        return int(
            np.searchsorted(np.cumsum(self._agreement), SKETCH_LOSS * (1 - self.recall))
        )

    def _survival(self, depth: int) -> np.ndarray:
        """Return the probability that one run to ``depth`` finds a pair, indexed by match count."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival = np.ones(len(match_counts))
        for _ in range(depth):
            failure_prob = 1 - survival * match_counts / SKETCH_TOKENS
            survival = 1 - failure_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * failure_prob
            )
        return survival * (match_counts >= self._min_agreeing)


def _flag_dense_buckets(paths: np.ndarray, similar_pairs: Pairs) -> np.ndarray:
    """Flag buckets whose fraction of similar pairs among compared members exceeds the threshold."""
    bounds = run_bounds(paths)
    sizes = np.diff(bounds)
    return (
        np.histogram(similar_pairs[0], bounds)[0]
        > DENSE_BUCKET_THRESHOLD * sizes * (sizes - 1) / 2
    )


def _sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["sketch"].to_pylist()), SKETCH_TYPE).reshape(
        len(batch), -1
    )
