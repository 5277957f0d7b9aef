"""Mix sources to target weights using Pareto order sampling.

The sampling is from Rosén, "On sampling with probability proportional to size" (1997).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.prefix_sums import with_prefix_sums
from varve.operators.joins import join_small_lookup
from varve.sources.scratch import Materializer, materialize, temporary_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Within a source, documents well below this word count are the least likely to be sampled.
STUB_WORDS = 100


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Hand the weights to the sources in turn, in the order of their names, again and again."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


@dataclass(frozen=True)
class Mixture:
    """Sample documents to fill a weighted word budget of ``volume`` times the corpus size.

    ``weight`` is an expression over ``source`` and ``source_rank``, the zero-based rank of the
    source name in code point order. Null counts as a source and sorts last. Each source is capped
    at ``max_copies`` copies, and any excess budget is redistributed to the others by weight.
    Sources with no words or no positive weight contribute nothing.

    A source with a sampling rate of 1.3 always contributes one copy of each document. For the
    remaining 0.3, each document gets an inclusion probability that increases with its length.
    Documents are ranked by random odds divided by inclusion odds, and the sample is the prefix of
    that ranking whose word count is closest to the target, with an error of at most half a
    document. Random draws depend only on ``seed`` and ``doc_id`` (null counts as an id), so runs
    are deterministic and duplicate rows are selected or dropped together. Null or empty text has
    zero words, and empty input produces empty output. ``apply`` preserves all other columns.
    """

    weight: Column
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``copies``, its ``size`` in words, and its source's size and target."""
        word_counts = materialize(_with_word_counts(docs))
        return self._with_copies(word_counts, self._quotas(word_counts)).selectExpr(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "inclusion",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the input rows, each repeated by its planned number of copies."""
        with temporary_tables() as store:
            quotas = self._quotas(store(_with_word_counts(docs)))
        plan = self._with_copies(
            _with_word_counts(docs, F.struct("*").alias("document")), quotas
        )
        return plan.select(F.inline(F.array_repeat("document", F.col("copies"))))

    def _targets(self, word_counts: DataFrame, store: Materializer) -> DataFrame:
        """Compute each source's target word count, without assuming all sources fit in one task."""
        stats = word_counts.groupBy("origin").agg(
            F.expr("sum(size) AS source_size"),
            F.expr(
                "round(try_divide(sum(size * fullness), sum(size)), 6) AS mean_fullness"
            ),
        )
        sources = stats.selectExpr(
            "*", "origin.source", f"source_size * {self.max_copies} AS cap"
        )
        by_name = [F.asc_nulls_last("source")]
        rank = {"source_rank": F.lit(1)}
        weighted = with_prefix_sums(sources, by_name, rank, store=store).withColumn(
            "weight", F.greatest(self.weight.cast("double"), F.lit(0.0))
        )
        # Water-filling: sources reach their caps in this order. Each gives a candidate level (words
        # per unit weight) assuming all earlier sources are capped; the true level is the maximum.
        by_capacity = [
            F.expr("try_divide(cap, weight)").asc_nulls_last(),
            "source_rank",
        ]
        sums = {"caps_before": "cap", "weights_before": "weight"}
        cumulative = store(with_prefix_sums(weighted, by_capacity, sums, store=store))
        words, weights = cumulative.selectExpr(
            "zeroifnull(sum(source_size))", "sum(weight)"
        ).first()
        remaining_words = self.volume * words - F.col("caps_before")
        levels = F.try_divide(remaining_words, F.lit(weights) - F.col("weights_before"))
        [level] = (
            cumulative.filter("weight > 0").select(F.zeroifnull(F.max(levels))).first()
        )
        target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
        return cumulative.select(
            "origin", "source_size", "mean_fullness", target.alias("target")
        )

    def _quotas(self, word_counts: DataFrame) -> DataFrame:
        """Return each source's target and ``cutoff``, the rank of its last sampled document."""
        with temporary_tables() as store:
            targets = self._targets(word_counts, store)
            ranked = self._ranked(word_counts, targets).filter("inclusion > 0")
            candidates = ranked.selectExpr(
                "origin", "rank", "size", "target - certain * source_size AS wanted"
            )
            cumulative = with_prefix_sums(
                candidates,
                ["rank", "size"],
                {"words_before": "size"},
                ["origin"],
                store,
            )
            sampled = cumulative.filter("words_before + size / 2 < wanted")
            cutoffs = sampled.groupBy("origin").agg(F.expr("max(rank) AS cutoff"))
            return materialize(targets.join(cutoffs, "origin", "left"))

    def _ranked(self, word_counts: DataFrame, targets: DataFrame) -> DataFrame:
        # The length adjustment keeps probabilities in [0, 1] and preserves the expected word count.
        inclusion = (
            "share + share * (1 - share) * (fullness - zeroifnull(mean_fullness))"
        )
        draw = (
            f"(shiftrightunsigned(xxhash64({self.seed}L, doc_id), 12) + 0.5D) / {2**52}"
        )
        rank = "try_divide(draw / (1 - draw) * (1 - inclusion), inclusion)"
        return (
            join_small_lookup(word_counts, targets, ["origin"])
            .selectExpr("*", "zeroifnull(try_divide(target, source_size)) AS rate")
            .selectExpr("*", "int(rate) AS certain", "rate - int(rate) AS share")
            .selectExpr("*", f"{inclusion} AS inclusion", f"{draw} AS draw")
            .selectExpr("*", f"{rank} AS rank")
        )

    def _with_copies(self, word_counts: DataFrame, quotas: DataFrame) -> DataFrame:
        copies = "certain + if(rank <= cutoff, 1, 0) AS copies"
        return self._ranked(word_counts, quotas).selectExpr("*", copies)


def _with_word_counts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Count words per document, and wrap the source in a struct to make a null-safe join key."""
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    df = docs.select(
        "doc_id", F.struct("source").alias("origin"), size.alias("size"), *extra_cols
    )
    return df.selectExpr("*", f"size / (size + {STUB_WORDS}) AS fullness")
