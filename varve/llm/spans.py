"""Span-level deduplication: remove runs of sentences or words that occur earlier in the corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import Columns, map_texts, run_bounds, text_or_empty
from varve.llm.words import RangeHashes, Words, between_spaces, expand, splitmix64_mix
from varve.operators.joins import join_lookup
from varve.session import scoped_settings
from varve.sources.scratch import materialize

# A word ends a sentence if it ends with a terminator, optionally followed by one closing character.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"')]»”’"

# Average number of words per clause when splitting a run-on sentence.
CLAUSE_WORDS = 3

_SPAN_SCHEMA = "span bigint, wording bigint, id bigint, check int, start int, end int, is_echo boolean"

# Starts and ends are sorted independently. A gap occurs where as many spans have ended as started.
_MERGED_SPANS_SQL = """zip_with(
    filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
    filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop),
    (start, stop) -> named_struct('start', start, 'end', stop))"""

_REMAINING_TEXT_SQL = """array_join(zip_with(
    array_prepend(removed.end, 0),
    array_append(removed.start, length(utf8)),
    (start, stop) -> string(substring(utf8, start + 1, stop - start))), '')"""


@dataclass(frozen=True)
class SpanDedup:
    """Remove every span that has already occurred in the same document or an earlier one.

    A span is either a run of at least ``sentences`` sentences and ``words`` words, or a passage:
    any window of ``passage_words`` consecutive words. The word minimum protects short sentences
    that recur by chance. Sentences end at a newline or at a terminator followed by whitespace.
    Spans are compared word by word, ignoring case and whitespace. Passages within one run of a
    single repeated word do not count as duplicates of each other.

    A run-on sentence (longer than ``passage_words``), such as an unpunctuated transcript, could
    hide shorter duplicates. It is therefore also split into clauses by content-defined chunking,
    with each boundary determined by its two adjacent words. Clauses form spans as sentences do.

    Shuffling every passage would cost one row per word. Instead, each passage gets an anchor
    derived only from its own words, and adjacent passages with the same anchor are shuffled as one
    row, called a stretch. Identical passages have identical anchors, so passages are compared
    individually only when stretches with the same anchor differ.

    Occurrences are ordered by ``doc_id``, nulls last, and then by position. Rows with the same id
    are not deduplicated against each other. Null, empty and short texts are unchanged, long texts
    are scanned in full, and empty input produces no rows. ``apply`` preserves all other columns.
    """

    sentences: int = 3
    words: int = 30
    passage_words: int = 50

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, remaining ``text``, and ``removed`` UTF-8 byte ranges."""
        removed_bytes = (
            "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start)"
        )
        return self._cleaned(docs.select("doc_id", "text")).selectExpr(
            "document.*", f"{removed_bytes} AS removed_bytes", "removed"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return rows with deduplicated ``text``, dropping those whose text was fully removed."""
        return self._cleaned(docs).filter("NOT lost_all").select("document.*")

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate ranges with a shuffle join. A text checksum disambiguates equal ids."""
        join_key = F.struct(
            F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("check")
        )
        keyed = docs.select(join_key.alias("identity"), F.struct("*").alias("document"))
        duplicate_ranges = self._repeats(keyed.select("identity", "document.text"))
        remaining_text = F.expr(
            f"if(removed IS NULL, document.text, {_REMAINING_TEXT_SQL})"
        )
        # Exploding makes Spark encode each text once, rather than once per remaining segment.
        utf8 = F.explode(F.array(text_or_empty("document.text").cast("binary")))
        return (
            keyed.join(duplicate_ranges, "identity", "left")
            .withColumn("utf8", utf8)
            .select(
                F.col("document").withField("text", remaining_text).alias("document"),
                F.expr("coalesce(removed, array()) AS removed"),
                F.expr(
                    "(removed[0].end - removed[0].start) <=> length(utf8) AS lost_all"
                ),
            )
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Find the byte ranges to remove, rescanning ambiguous stretches passage by passage."""
        join_key = F.struct("id", "check").alias("identity")
        matches = _materialize_duplicate_spans(
            map_texts(texts.select("identity.*", "text"), self._spans, _SPAN_SCHEMA)
        )
        anchors = F.collect_set("span").alias("anchors")
        ambiguous = matches.filter("is_disputed").groupBy(join_key).agg(anchors)
        rescan = join_lookup(texts, ambiguous, ["identity"]).select(
            "identity.*", "text", "anchors"
        )
        return (
            matches.filter("NOT is_disputed")
            .unionByName(
                _materialize_duplicate_spans(
                    map_texts(rescan, self._passages, _SPAN_SCHEMA)
                )
            )
            .groupBy(join_key)
            .agg(F.expr("collect_set(struct(start, end)) AS spans"))
            .withColumns(
                {
                    "starts": F.sort_array("spans.start"),
                    "ends": F.sort_array("spans.end"),
                }
            )
            .selectExpr("identity", f"{_MERGED_SPANS_SQL} AS removed")
        )

    def _spans(self, batch: pa.RecordBatch) -> Columns:
        """Hash each text's spans. Stretches are keyed by anchor; ``wording`` hashes their words."""
        words = Words(batch["text"].to_pylist(), between_spaces())
        hasher = RangeHashes(words.hashes)
        starts, ends = self._word_ranges(words)
        hashes = hasher.of(starts, ends)
        is_repeat = _flag_repeats_within_text(hashes, words.text_of[starts], starts)
        sentence_cols = (starts, ends, hashes, np.zeros_like(hashes), is_repeat)

        starts, ends, anchors = self._stretches(words, hasher)
        is_repeat = _flag_repeats_within_text(
            anchors, words.text_of[starts], _word_run_ids(words)[starts]
        )
        stretch_cols = (starts, ends, anchors, hasher.of(starts, ends), is_repeat)
        return _span_rows(
            batch, words, *map(np.concatenate, zip(sentence_cols, stretch_cols))
        )

    def _passages(self, batch: pa.RecordBatch) -> Columns:
        """Hash every passage in the stretches whose anchor is in the ``anchors`` column."""
        words = Words(batch["text"].to_pylist(), between_spaces())
        hasher = RangeHashes(words.hashes)
        starts, ends, anchors = self._stretches(words, hasher)
        is_ambiguous = np.isin(
            anchors.view(np.int64), batch["anchors"].flatten().to_numpy()
        )
        stretch_idx, offsets = expand(
            (ends - starts - self.passage_words + 1) * is_ambiguous
        )
        starts = starts[stretch_idx] + offsets
        ends = starts + self.passage_words
        hashes = hasher.of(starts, ends)
        is_repeat = _flag_repeats_within_text(
            hashes, words.text_of[starts], _word_run_ids(words)[starts]
        )
        return _span_rows(
            batch, words, starts, ends, hashes, np.zeros_like(hashes), is_repeat
        )

    def _stretches(self, words: Words, hasher: RangeHashes) -> tuple[np.ndarray, ...]:
        """Return the start, end and anchor of each run of passages that share an anchor.

        As in winnowing, a passage's anchor is its leftmost n-gram with the minimum hash. The n-gram
        size, a quarter of the passage length, affects only performance.
        """
        ngram_size = max(1, self.passage_words // 4)
        starts = np.arange(len(words.hashes) - ngram_size + 1)
        # Invert the bits so that an anchor never collides with a span of the same words.
        ngram_hashes = ~hasher.of(starts, starts + ngram_size)
        min_idx = _sliding_window_argmin(
            ngram_hashes, self.passage_words - ngram_size + 1
        )
        first_text = words.text_of[: len(min_idx)]
        last_text = words.text_of[self.passage_words - 1 :]
        passage_starts = np.flatnonzero(first_text == last_text)
        bounds = run_bounds(min_idx[passage_starts])
        first = passage_starts[bounds[:-1]]
        last = passage_starts[bounds[1:] - 1]
        return first, last + self.passage_words, ngram_hashes[min_idx[first]]

    def _word_ranges(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated word ranges of all sentence and clause spans."""
        bounds = _sentence_bounds(words)
        sentence_ids, _ = expand(np.diff(bounds))
        is_run_on = (np.diff(bounds) > self.passage_words)[sentence_ids]
        sentence_spans = self._shortest_spans(bounds, words.text_of)
        clause_spans = self._shortest_spans(
            _clause_bounds(words, bounds, is_run_on), sentence_ids
        )
        starts, ends = np.hstack([sentence_spans, clause_spans])
        radix = len(sentence_ids) + 1
        encoded_spans = np.sort(starts * radix + ends)
        return np.divmod(encoded_spans[run_bounds(encoded_spans)[:-1]], radix)

    def _shortest_spans(self, bounds: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return the starts and ends of the shortest spans that begin or end at each boundary.

        Together they cover every sentence of any longer span, so no others need to be compared.
        Spans that cross from one group in ``group_ids`` into another are dropped.
        """
        idx = np.arange(len(bounds))
        min_end_idx = np.maximum(
            idx + self.sentences, np.searchsorted(bounds, bounds + self.words)
        )
        end_idx = np.minimum(
            min_end_idx, np.searchsorted(bounds, bounds + self.passage_words)
        )
        start_idx = np.searchsorted(end_idx, idx, "right") - 1

        has_forward = end_idx < len(bounds)
        has_distinct_backward = (start_idx >= 0) & (end_idx[start_idx] != idx)
        starts = bounds[
            np.concatenate([idx[has_forward], start_idx[has_distinct_backward]])
        ]
        ends = bounds[
            np.concatenate([end_idx[has_forward], idx[has_distinct_backward]])
        ]
        return np.stack([starts, ends])[:, group_ids[starts] == group_ids[ends - 1]]


def _materialize_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Materialize duplicate spans, plus ambiguous ones whose anchor has multiple content hashes.

    Frequent spans are aggregated with ``min`` rather than collected. Shuffle files are cleaned up
    as soon as the result is materialized, to free disk space for the next step.
    """
    repeated = (
        spans.groupBy("span")
        .agg(
            F.expr("min(id) AS first_id"),
            F.expr("count(*) AS occurrences"),
            F.expr("min(wording) != max(wording) AS is_disputed"),
        )
        .filter("occurrences > 1")
    )
    matches = (
        join_lookup(spans.drop("wording"), repeated, ["span"])
        .filter("is_disputed OR is_echo OR NOT id <=> first_id")
        .select("span", "id", "check", "start", "end", "is_disputed")
    )
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scoped_settings(spans.sparkSession, cleanup_conf):
        return materialize(matches)


def _span_rows(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
    content_hashes: np.ndarray,
    is_repeat: np.ndarray,
) -> Columns:
    """Convert word ranges to span rows with a document key and UTF-8 byte offsets."""
    text_idx = words.text_of[starts]
    # A span includes its trailing whitespace, and also leading whitespace at the start of a text.
    text_start = words.text_starts[text_idx]
    text_end = words.text_starts[text_idx + 1] - 1
    start = np.where(starts == words.first[text_idx], text_start, words.starts[starts])
    end = np.minimum(np.append(words.starts, len(words.original))[ends], text_end)
    base_offset, start, end = _utf8_offsets(
        words.original, np.stack([text_start, start, end])
    )
    return {
        "span": hashes.view(np.int64),
        "wording": content_hashes.view(np.int64),
        "id": batch["id"].take(text_idx),
        "check": batch["check"].take(text_idx),
        "start": start - base_offset,
        "end": end - base_offset,
        "is_echo": is_repeat,
    }


def _flag_repeats_within_text(
    hashes: np.ndarray, text_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag hashes that first occurred at a different position in the same text."""
    keys = hashes + text_idx.astype(np.uint64)
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return positions != positions[first_idx[inverse]]


def _word_run_ids(words: Words) -> np.ndarray:
    """Return a run id for each word, shared by consecutive identical words."""
    return np.cumsum(words.hashes != np.roll(words.hashes, 1))


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last = words.ends - 1
    last -= np.isin(words.original[last], list(map(ord, CLOSING_PUNCTUATION))) & (
        last > words.starts
    )
    is_boundary = np.append(
        True, np.isin(words.original[last], list(map(ord, SENTENCE_TERMINATORS)))
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.original == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _clause_bounds(
    words: Words, sentence_bounds: np.ndarray, is_run_on: np.ndarray
) -> np.ndarray:
    """Add content-defined boundaries within run-on sentences, never between identical words."""
    is_boundary = np.zeros(len(is_run_on) + 1, bool)
    idx = np.flatnonzero(is_run_on)
    prev = words.hashes[idx - 1]
    curr = words.hashes[idx]
    is_boundary[idx] = (prev != curr) & (
        splitmix64_mix(prev - curr) % CLAUSE_WORDS == 0
    )
    is_boundary[sentence_bounds] = True
    return np.flatnonzero(is_boundary)


def _utf8_offsets(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert code point positions to UTF-8 byte offsets. Each limit reached adds one byte."""
    multibyte_indices = (
        np.flatnonzero(code_points >= limit) for limit in (0x80, 0x800, 0x10000)
    )
    return positions + sum(
        np.searchsorted(indices, positions) for indices in multibyte_indices
    )
