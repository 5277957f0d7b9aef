"""Word-level language identification for texts that may mix languages."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import Columns, list_array, map_texts, run_bounds
from varve.llm.words import Words, all_characters, expand
from varve.sources.scratch import materialized

UNDETERMINED = "und"

# Unicode blocks of each script, as inclusive code point ranges. All other letters share a script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

# A language is a candidate for a script if at least this fraction of its training words use it.
MIN_SCRIPT_SHARE = 0.01

GRAM_LENGTHS = (1, 2, 3)
GRAM_BUCKETS = 2**16

# The model takes 256 KiB per language, so this caps its size at 64 MiB.
MAX_LANGUAGES = 256

# Cap on one word's penalty against a candidate, so a name or loanword cannot force a switch.
MAX_WORD_EVIDENCE = 8.0

_NUM_CHAR_CLASSES = len(SCRIPTS) + 2
_SMOOTHING = 0.01
_EXCLUDED_LOG_PROB = -1e4

# Viterbi decoding is vectorised across the texts in a block, so larger blocks need fewer steps.
_BLOCK_BYTES = 2 * 2**20

_RESULT_SCHEMA = """doc_id bigint, lang string, score double,
    spans array<struct<start: int, end: int, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """For each language, the log probabilities of hashed letter n-grams and the scripts it uses."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates_by_script: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score`` and ``spans`` for each row, using only its text.

        Each word is scored for the languages that use its script. Viterbi decoding finds the best
        label sequence, with a cost of ``switch_penalty`` nats per language switch; ``spans`` holds
        it as half-open code point ranges. ``lang`` is the language with the most letters, with ties
        broken by name. ``score`` is its fraction of the letters times its probability over its own
        spans. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
        model is empty. Long texts are not truncated, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def label_block(block: pa.RecordBatch) -> Columns:
            words = Words(block["text"].to_pylist(), _script_lookup_table())
            return {
                "doc_id": block["doc_id"],
                **broadcast_model.value.label(words, switch_penalty),
            }

        return map_texts(
            docs.select("doc_id", "text"), label_block, _RESULT_SCHEMA, _BLOCK_BYTES
        )

    def label(self, words: Words, switch_penalty: float) -> Columns:
        """Compute the ``lang``, ``score`` and ``spans`` columns of ``identify`` for one block."""
        scores = self._word_scores(words)
        num_texts = len(words.counts)
        text_ids = words.text_of
        path = viterbi(scores, words.first, switch_penalty)
        letter_counts = np.zeros((num_texts, len(self.languages)), np.int64)
        np.add.at(letter_counts, (text_ids, path), words.ends - words.starts)
        main_lang = letter_counts.argmax(axis=1)
        letter_fraction = letter_counts.max(axis=1) / np.maximum(
            letter_counts.sum(axis=1), 1
        )

        is_main_lang = path == main_lang[text_ids]
        logits = np.stack(
            [
                np.bincount(text_ids, lang_scores * is_main_lang, num_texts)
                for lang_scores in scores.T
            ]
        )
        confidence = np.exp(
            logits[main_lang, np.arange(num_texts)] - np.logaddexp.reduce(logits)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        bounds = run_bounds(text_ids * len(self.languages) + path)
        first_word = bounds[:-1]
        last_word = bounds[1:] - 1
        text_start = words.text_starts[text_ids[first_word]]
        fields = [
            words.starts[first_word] - text_start,
            words.ends[last_word] - text_start,
            lang_codes.take(path[first_word]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return {
            "lang": lang_codes.take(
                np.where(words.counts > 0, main_lang, len(self.languages))
            ),
            "score": letter_fraction * confidence * (self.languages != (UNDETERMINED,)),
            "spans": list_array(
                spans, np.bincount(text_ids[first_word], minlength=num_texts)
            ),
        }

    def _word_scores(self, words: Words) -> np.ndarray:
        """Return each word's log-likelihood per language, in nats relative to its best candidate."""
        _, unique_idx, inverse_idx = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        scores = np.zeros((len(unique_idx), len(self.languages)), np.float32)
        for length in GRAM_LENGTHS:
            word_idx, buckets = _hash_ngrams(words, unique_idx, length)
            for lang_idx, log_probs in enumerate(self.log_probabilities):
                scores[:, lang_idx] += np.bincount(
                    word_idx, log_probs[buckets], len(unique_idx)
                )
        is_candidate = self.candidates_by_script[words.kinds[words.starts[unique_idx]]]
        best_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        relative_scores = np.maximum(
            (scores - best_scores) / len(GRAM_LENGTHS), -MAX_WORD_EVIDENCE
        )
        return np.where(is_candidate, relative_scores, _EXCLUDED_LOG_PROB)[inverse_idx]


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts from every ``text`` with a ``lang``, including duplicates.

    Counts are pre-aggregated within each task, so a dominant language or word causes no skew.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("lang", "text").filter("lang IS NOT NULL")
    partial_counts = map_texts(
        labelled,
        _count_ngrams_and_scripts,
        "lang string, slot int, count bigint",
        _BLOCK_BYTES,
    )
    with materialized(
        partial_counts.groupBy("lang", "slot").agg(F.expr("sum(count) AS count"))
    ) as totals:
        if totals.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"the texts are labelled with more than {MAX_LANGUAGES} languages"
            )
        profiles = totals.toArrow()
    languages = pc.unique(profiles["lang"]).sort()
    count_matrix = np.zeros((max(len(languages), 1), GRAM_BUCKETS + _NUM_CHAR_CLASSES))
    lang_idx = pc.index_in(profiles["lang"], languages).to_numpy()
    count_matrix[lang_idx, profiles["slot"].to_numpy()] = profiles["count"].to_numpy()

    ngram_freqs, script_freqs = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in np.hsplit(count_matrix, [GRAM_BUCKETS])
    )
    # Smooth towards the mean across languages, so an unseen n-gram favours none of them.
    smoothed = ngram_freqs + _SMOOTHING * (
        ngram_freqs.mean(axis=0) + _SMOOTHING / GRAM_BUCKETS
    )
    uses_script = script_freqs.T >= MIN_SCRIPT_SHARE
    return LanguageModel(
        tuple(languages.to_pylist()) or (UNDETERMINED,),
        np.log(smoothed).astype(np.float32),
        uses_script | ~uses_script.any(axis=1, keepdims=True),
    )


def viterbi(scores: np.ndarray, first: np.ndarray, switch_penalty: float) -> np.ndarray:
    """Return one label (column index) per row, maximising the total score minus switch penalties.

    Text t spans the rows ``first[t]:first[t + 1]``. Each step is vectorised across all texts.
    """
    lengths = np.diff(first)
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step, rank = expand(active_counts)
    rows_by_step = first[longest_first[rank]] + step
    bounds = np.append(0, np.cumsum(active_counts)).tolist()

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the row slices for a step and for the same texts at the previous step."""
        prev_start, start, end = bounds[step - 1 : step + 2]
        return slice(start, end), slice(prev_start, prev_start + end - start)

    path_scores = scores[rows_by_step]
    steps = range(1, len(active_counts))
    for curr, prev in map(get_step_slices, steps):
        prev_scores = path_scores[prev]
        path_scores[curr] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -switch_penalty
        )

    labels = path_scores.argmax(axis=1)
    rows = np.arange(len(path_scores))
    keep_label = path_scores >= path_scores[rows, labels, None] - switch_penalty
    for curr, prev in map(get_step_slices, reversed(steps)):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[rows[prev], labels[curr]]
        )
    path = np.empty_like(labels)
    path[rows_by_step] = labels
    return path


def _count_ngrams_and_scripts(block: pa.RecordBatch) -> Columns:
    """Count each language's n-grams and words per script. Script slots follow the n-gram slots."""
    languages = pc.unique(block["lang"])
    slots = []
    counts = []
    for lang in languages:
        texts = block["text"].filter(pc.equal(block["lang"], lang))
        words = Words(texts.to_pylist(), _script_lookup_table())
        _, unique_idx, word_counts = np.unique(
            words.hashes, return_index=True, return_counts=True
        )
        slot_counts = np.zeros(GRAM_BUCKETS + _NUM_CHAR_CLASSES)
        for length in GRAM_LENGTHS:
            word_idx, buckets = _hash_ngrams(words, unique_idx, length)
            slot_counts += np.bincount(buckets, word_counts[word_idx], len(slot_counts))
        slot_counts[GRAM_BUCKETS:] = np.bincount(
            words.kinds[words.starts], minlength=_NUM_CHAR_CLASSES
        )
        slots.append(np.flatnonzero(slot_counts))
        counts.append(slot_counts[slots[-1]])
    lang, _ = expand(np.array([len(lang_slots) for lang_slots in slots]))
    return {
        "lang": languages.take(lang),
        "slot": np.concatenate(slots),
        "count": np.concatenate(counts),
    }


def _hash_ngrams(
    words: Words, selected: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the selected words' n-grams, returning each one's index into ``selected`` and bucket.

    The same n-gram maps to different buckets as a prefix, infix, suffix or whole word.
    """
    starts = words.starts[selected]
    ends = words.ends[selected]
    counts = np.maximum(ends - starts - length + 1, 0)
    word_idx, offset = expand(counts)
    ngram_starts = starts[word_idx] + offset
    hashes = words.characters.of(ngram_starts, ngram_starts + length).view(np.int64)
    return word_idx, (hashes + (offset == 0) + 2 * (offset == counts[word_idx] - 1)) & (
        GRAM_BUCKETS - 1
    )


@cache
def _script_lookup_table() -> np.ndarray:
    """Map each code point to a character class: 0 for non-letters, otherwise a script id from 1."""
    is_letter = np.strings.isalpha(all_characters())
    script_ids = np.ones(len(is_letter), np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), start=2):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids * is_letter
