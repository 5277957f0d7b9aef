"""Near-duplicate detection for embeddings, using p-stable LSH and exact cosine verification.

The hashing is from Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004). For unit vectors, cosine similarity c equals Euclidean distance sqrt(2 - 2c).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import links
from varve.llm.tasks import apply_to_column, list_array
from varve.llm.words import splitmix64_mix
from varve.sources.scratch import Materializer, temporary_tables

# Quantisation step of a projection, as a multiple of the distance at the similarity threshold.
STEP_WIDTH = 4

# Target number of unrelated vectors that a vector collides with per hash table, which sets the
# number of projections. Larger buckets need fewer tables, and each table shuffles all vectors again.
BACKGROUND_SAMPLE_SIZE = 512
MIN_PROJECTIONS = 3

# Number of largest buckets whose centres are used to skip comparisons. This loses no links.
CENTRES = 256

_IS_VALID_VECTOR = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors with the same ``label`` and a float64 cosine similarity >= ``threshold``.

    The number of hash tables is chosen so that a pair at the threshold is found with probability
    ``recall``, and closer pairs with higher probability. A pair is counted only in the first table
    where it collides. Large buckets are split into blocks of ``block_vectors``, and each pair of
    blocks is compared independently.

    A vector has no links if it or its label is null, if it is zero or empty, or if it contains a
    null or non-finite value. Vectors of different dimensions are never linked. Each row is treated
    as a separate vector, even if its id is null or duplicated. Empty input returns no rows, and
    other columns are ignored.
    """

    threshold: float = 0.93
    recall: float = 0.99
    block_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return each row's ``vec_id``, ``n_links``, ``component_id`` and whether it is ``kept``.

        ``n_links`` counts the other rows that are linked to it directly. ``component_id`` is the
        minimum id in its connected component, and the row with that id is kept.
        """
        vectors_df = embeddings.selectExpr(
            "vec_id AS id", "label", "embedding AS vector"
        )
        digest = F.when(F.expr(_IS_VALID_VECTOR), links.digest("label", "vector"))
        items = vectors_df.withColumn("digest", digest)
        [max_label_count] = (
            vectors_df.groupBy("label").count().agg(F.max("count")).first()
        )
        hash_vectors = partial(
            self._buckets, projections=self._projections(max_label_count or 1)
        )
        with temporary_tables() as store:
            buckets = apply_to_column(hash_vectors, "vector", "array<bigint>")
            hashed = store(
                links.collapse_exact_duplicates(items).withColumn("buckets", buckets)
            )
            nodes = self._with_cliques(hashed, store)
            members = _explode_lsh_buckets(nodes).selectExpr(
                *("group", "node", "copies", "clique", "vector"),
                "slice(buckets, 1, table) AS earlier",
                f"1 / {self.block_vectors} AS load",
            )
            verified_links = links.compare_groups(members, self._compare, store)
            all_links = verified_links.unionByName(links.clique_links(nodes))
            return links.classes(items, nodes, all_links, store).selectExpr(
                "id AS vec_id",
                "n_links",
                "class_id AS component_id",
                "id <=> class_id AS kept",
            )

    @property
    def _step(self) -> float:
        return STEP_WIDTH * math.sqrt(2 - 2 * self.threshold)

    def _collision(self, cosine: float) -> float:
        """Return the probability that two unit vectors collide on one quantised projection."""
        width_ratio = self._step / math.sqrt(2 - 2 * cosine)
        boundary_term = (
            math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
        )
        return math.erf(width_ratio / math.sqrt(2)) - boundary_term

    def _projections(self, num_vectors: int) -> int:
        return max(
            MIN_PROJECTIONS,
            math.ceil(
                math.log(BACKGROUND_SAMPLE_SIZE / num_vectors, self._collision(0))
            ),
        )

    def _buckets(self, vectors: pa.ListArray, projections: int) -> pa.ListArray:
        """Hash each vector to one bucket per LSH table."""
        table_miss_prob = 1 - self._collision(self.threshold) ** projections
        num_tables = math.ceil(math.log(1 - self.recall, table_miss_prob))
        buckets = np.zeros((len(vectors), num_tables), np.uint64)
        for rows, unit_vectors in _group_by_dimension(vectors):
            rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
            hashes = rng.integers(2**64, size=num_tables, dtype=np.uint64)
            for _ in range(projections):
                projected = unit_vectors @ rng.standard_normal(
                    (unit_vectors.shape[1], num_tables)
                )
                bins = np.floor(projected / self._step + rng.random(num_tables)).astype(
                    np.int64
                )
                hashes = splitmix64_mix(hashes + bins.view(np.uint64))
            buckets[rows] = hashes
        return list_array(
            buckets.view(np.int64).ravel(), np.full(len(vectors), num_tables)
        )

    def _with_cliques(self, nodes: DataFrame, store: Materializer) -> DataFrame:
        """Assign a clique to vectors within half the threshold angle of a large bucket's centre.

        Angles obey the triangle inequality, so vectors sharing a centre and label are all linked.
        """
        members = _explode_lsh_buckets(nodes)
        bucket_sizes = (
            members.groupBy("group").count().filter(f"count > {2 * self.block_vectors}")
        )
        largest_buckets = F.broadcast(
            bucket_sizes.orderBy(F.desc("count"), "group").limit(CENTRES)
        )
        samples = (
            members.join(largest_buckets, "group")
            .filter(links.is_sampled("count"))
            .groupBy("count", "group")
            .agg(F.expr("collect_list(vector) AS vectors"))
            .toArrow()
            .sort_by([("count", "descending"), ("group", "ascending")])
        )
        medians = [
            np.median(_normalize_vectors(sample.values), axis=0)
            for sample in samples["vectors"]
        ]
        centres = [
            median / np.linalg.norm(median) for median in medians if median.any()
        ]
        if not centres:
            return nodes.selectExpr("*", "bigint(NULL) AS clique")
        centre_idx = apply_to_column(
            partial(self._near_centre, centres=centres), "vector", "int"
        )
        clique_expr = "if(centre < 0, NULL, xxhash64(label, centre)) AS clique"
        return store(
            nodes.withColumn("centre", centre_idx).selectExpr("*", clique_expr)
        )

    def _near_centre(
        self, vectors: pa.ListArray, centres: list[np.ndarray]
    ) -> pa.Array:
        """Return the index of each vector's first centre within half the threshold angle, or -1."""
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12
        centre_indices = np.full(len(vectors), -1)
        for rows, unit_vectors in _group_by_dimension(vectors):
            for idx, centre in reversed(list(enumerate(centres))):
                if len(centre) == unit_vectors.shape[1]:
                    centre_indices[rows[unit_vectors @ centre >= half_angle_cosine]] = (
                        idx
                    )
        return pa.array(centre_indices)

    def _compare(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> links.Pairs:
        unit_vectors = _normalize_vectors(tile["vector"])
        rows, columns = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= self.threshold
        )
        left, right = left[rows], right[columns]
        left, right = left[left != right], right[left != right]
        if len(left):
            for earlier_buckets in _to_matrix(tile["earlier"]).T:
                is_new_pair = earlier_buckets[left] != earlier_buckets[right]
                left = left[is_new_pair]
                right = right[is_new_pair]
        return left, right


def _explode_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Explode each node to one row per hash ``table``, with a ``group`` key of label and bucket."""
    exploded = nodes.selectExpr("*", "posexplode(buckets) AS (table, bucket)")
    return exploded.selectExpr("*", "xxhash64(label, bucket) AS group")


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _normalize_vectors(vectors.take(rows))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, scaling first to avoid overflow when squaring."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
