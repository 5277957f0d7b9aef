"""A self-join of documents on the Jaccard similarity of their word n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm import links
from varve.llm.chosen_paths import ChosenPaths
from varve.llm.shingles import hash_shingles, jaccard_similarities, minhash_sketch
from varve.llm.tasks import (
    Columns,
    apply_to_texts,
    map_batches,
    map_groups,
    run_bounds,
    text_or_empty,
)
from varve.sources.scratch import Materializer, temporary_tables

# Approximate limit on the text size of one block in the exact comparison.
BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``shingle_words``-gram sets have a Jaccard similarity >= ``threshold``.

    The Chosen Path algorithm partitions the sets into buckets of at most ``small_bucket``, using
    shuffles while a bucket exceeds ``task_bucket``. It is repeated until a pair at the threshold is
    found with probability ``recall``. Connected candidates are then compared exactly, in blocks of
    up to ``block_documents``, so there are no false positives.

    Text is tokenised on whitespace, ignoring case. A text shorter than ``shingle_words`` is a single
    shingle, so null, empty and blank texts are duplicates of each other. Each row is treated as a
    separate document, even if its id is null or duplicated. Long texts are not truncated, and empty
    input returns no rows. ``keep_first`` preserves all other columns.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 256
    task_bucket: int = 4096
    block_documents: int = 512

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "the threshold must be 0.1 to 1, and the recall at most 0.99999"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and ``n_links``.

        ``n_links`` counts the other rows linked to it directly, including exact duplicates.
        ``class_id`` is the minimum id in its connected component, or null if all its ids are null.
        """
        return self._classes(docs).selectExpr("id AS doc_id", "class_id", "n_links")

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping one row with the minimum id per connected component."""
        representatives = self._classes(docs).filter("id <=> class_id")
        keyed_docs = docs.select(_document_key(), F.struct("*").alias("document"))
        retained_docs = keyed_docs.join(
            representatives.selectExpr("struct(id, digest) AS identity"),
            "identity",
            "semi",
        )
        return retained_docs.dropDuplicates(["identity"]).select("document.*")

    def _classes(self, docs: DataFrame) -> DataFrame:
        search = ChosenPaths(
            self.threshold, self.recall, self.small_bucket, self.task_bucket
        )
        sketches = apply_to_texts(self._sketches, "text", "binary").alias("sketch")
        with temporary_tables() as store:
            items = store(
                docs.select(_document_key(), sketches).select("identity.*", "sketch")
            )
            nodes = store(links.collapse_exact_duplicates(items))
            star_edges = links.star_edges(search.candidate_edges(nodes, store), store)
            members = self._with_cliques(
                store(self._members(docs, nodes, star_edges)), store
            )
            verified_links = links.compare_groups(members, self._compare, store)
            all_links = verified_links.unionByName(links.clique_links(members))
            return links.classes(items, nodes, all_links, store)

    def _members(
        self, docs: DataFrame, nodes: DataFrame, star_edges: DataFrame
    ) -> DataFrame:
        """Fetch one text per node with a candidate match. Each connected component is one group."""
        groups = star_edges.selectExpr(
            "explode(array(high, low)) AS node", "low AS group"
        ).distinct()
        candidates = groups.join(nodes, "node").selectExpr(
            "struct(first_id AS id, digest) AS identity", "group", "node", "copies"
        )
        texts = docs.select(_document_key(), text_or_empty().alias("text"))
        load_expr = f"least(greatest(octet_length(text) / {BLOCK_BYTES}, 1 / {self.block_documents}), 1)"
        candidate_texts = texts.join(candidates, "identity").dropDuplicates(
            ["identity"]
        )
        return candidate_texts.selectExpr(
            "group", "node", "copies", "text", f"{load_expr} AS load"
        )

    def _with_cliques(self, members: DataFrame, store: Materializer) -> DataFrame:
        """Assign a clique to members within half the threshold distance of a large group's centre.

        Jaccard distance obeys the triangle inequality, so these are all linked to each other.
        """
        group_sizes = members.groupBy("group").agg(
            F.expr("count(*) AS size"), F.expr("sum(load) AS blocks")
        )
        large_groups = store(group_sizes.filter("blocks > 2").drop("blocks"))
        small_group_members = members.join(
            large_groups, "group", "left_anti"
        ).selectExpr("*", "bigint(NULL) AS clique")
        if large_groups.isEmpty():
            return small_group_members
        large_group_members = members.join(large_groups, "group")
        samples = large_group_members.filter(links.is_sampled("size")).select(
            "group", "text"
        )
        centres = store(
            map_groups(samples, "group", self._centres, "group bigint, centre binary")
        )
        with_cliques = map_batches(
            large_group_members.join(centres, "group", "left"),
            self._mark_clique,
            small_group_members.schema.toDDL(),
        )
        return small_group_members.unionByName(store(with_cliques))

    def _sketches(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in minhash_sketch(texts, self.shingle_words)],
            pa.binary(),
        )

    def _set_of(self, text: pa.StringScalar) -> np.ndarray:
        return np.unique(hash_shingles([text.as_py()], self.shingle_words)[0])

    def _centres(self, samples: pa.RecordBatch) -> Columns:
        """Compute each group's centre as the shingles in a majority of its sampled members."""
        bounds = run_bounds(samples["group"].to_numpy())
        centres = []
        for start, end in pairwise(bounds):
            shingle_sets = [self._set_of(text) for text in samples["text"][start:end]]
            hashes, doc_counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centres.append(hashes[2 * doc_counts > len(shingle_sets)].tobytes())
        return {
            "group": samples["group"].take(bounds[:-1]),
            "centre": pa.array(centres),
        }

    def _mark_clique(self, members: pa.RecordBatch) -> Columns:
        outside_clique = []
        for text, centre_bytes in zip(members["text"], members["centre"]):
            shingles = self._set_of(text)
            centre = np.frombuffer(centre_bytes.as_py() or b"", np.uint64)
            overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
            outside_clique.append(
                overlap / (len(shingles) + len(centre) - overlap)
                < (1 + self.threshold) / 2
            )
        clique = pa.array(members["group"].to_numpy(), mask=np.array(outside_clique))
        return dict(zip(members.schema.names, members.columns), clique=clique)

    def _compare(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> links.Pairs:
        hashes, text_ids = hash_shingles(tile["text"].to_pylist(), self.shingle_words)
        rows, columns = np.nonzero(
            jaccard_similarities(hashes, text_ids, left, right) >= self.threshold
        )
        return left[rows], right[columns]


def _document_key() -> Column:
    """Build a join key from the id and text digest. Using a struct makes the join null-safe."""
    fields = F.col("doc_id").alias("id"), links.digest("text").alias("digest")
    stored_schema = "struct<id: bigint, digest: struct<high: bigint, low: bigint>>"
    return F.struct(*fields).cast(stored_schema).alias("identity")
