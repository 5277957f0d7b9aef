"""Queries that run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.embeddings import EmbeddingDedup
from varve.llm.jaccard import JaccardJoin
from varve.llm.language import train_language_model
from varve.llm.mixing import Mixture, round_robin_weights
from varve.llm.packing import Packer
from varve.llm.sharding import assign_shards
from varve.llm.spans import SpanDedup
from varve.llm.toxicity import ToxicityChain, train_chain

# Documents with a toxicity probability at or above this threshold are rejected.
TOXIC_PROBABILITY = 0.5

SHARDS = 8

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# Hold out 20% of documents from language identification training to measure accuracy.
IS_HELD_OUT = "ifnull(crc32(string(doc_id)) % 5 = 0, true)"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def train_toxicity_chain(spark: SparkSession, source_dir: str) -> ToxicityChain:
    """Train a classifier chain on labelled documents: spam (low quality) first, then toxicity."""
    labels = read_table(spark, source_dir, "labels")
    categories = labels.selectExpr("doc_id", "quality = 0 AS spam", "toxic")
    return train_chain(
        read_table(spark, source_dir, "documents"), categories, ["spam", "toxic"]
    )


def build_source_mixture() -> Mixture:
    """Build a mixture with round-robin weights 3, 1, 2, targeting 1.5x the corpus word count."""
    return Mixture(round_robin_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into pieces with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = Packer(SEQUENCE_TOKENS).cut(docs, str(tokenizer_file), END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset."""
    return Packer(SEQUENCE_TOKENS).place(
        tokenize_into_pieces(docs, tokenizer_dir).drop("ids")
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset, keeping its token ``ids``."""
    return Packer(SEQUENCE_TOKENS).place_with_ids(
        tokenize_into_pieces(docs, tokenizer_dir)
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for spam and toxicity, and flag rejected documents."""
    scores = train_toxicity_chain(spark, source_dir).probabilities().alias("scores")
    scored = read_table(spark, source_dir, "documents").select("doc_id", scores)
    return scored.selectExpr(
        "doc_id",
        "scores.toxic AS toxic_probability",
        "scores.spam AS spam_probability",
        f"scores.toxic >= {TOXIC_PROBABILITY} AS rejected",
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.8 on 5-word shingles, and count their links."""
    return JaccardJoin().classes(read_table(spark, source_dir, "documents"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate document text by removing passages that occur earlier in the corpus."""
    return SpanDedup().report(read_table(spark, source_dir, "documents"))


def document_shards(
    spark: SparkSession, source_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Order documents by text hash and split them into shards of roughly equal byte size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents")
    assignments = assign_shards(
        docs, shards, F.xxhash64(text), [F.crc32(text).alias("text_crc32")]
    )
    # When balancing by bytes, adding a shard moves every boundary, so ``grown_shard`` is null.
    return assignments.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link same-label vectors at cosine similarity >= 0.93 and keep one per connected component."""
    return EmbeddingDedup().components(read_table(spark, source_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit decreasing."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language identifier on 80% of documents and predict every document's language."""
    docs = read_table(spark, source_dir, "documents")
    predictions = train_language_model(docs.filter(f"NOT {IS_HELD_OUT}")).identify(docs)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang AS lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mixture."""
    plan = build_source_mixture().plan(read_table(spark, source_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
