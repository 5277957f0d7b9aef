"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema, and their results are written as Parquet to the cluster's shared directory, so losing an
executor never requires recomputing more than one stage. Edge-case rows are handled as defined by
each operator, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import queries
from varve.llm.jaccard import JaccardJoin
from varve.llm.spans import SpanDedup
from varve.sources.scratch import materialize, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    toxic_probability = queries.train_toxicity_chain(spark, sf_dir).probabilities()[
        "toxic"
    ]
    return docs.filter(toxic_probability < queries.TOXIC_PROBABILITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster; documents without words form one cluster."""
    return JaccardJoin().keep_first(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen earlier in the corpus, dropping documents that contain nothing else."""
    return SpanDedup().apply(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document IDs."""
    return queries.build_source_mixture().apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece a sequence and offset.

    To rebuild a sequence, concatenate its pieces' ``ids`` in ``offset`` order; no text is needed.
    """
    return queries.pack_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with temporary_tables() as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))
