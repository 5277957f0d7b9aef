import random
import re
from itertools import accumulate, combinations, pairwise

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    run_corpus_sql,
    generate_text,
    with_conflicting_columns,
)
from varve.llm import queries
from varve.llm.spans import CLAUSE_WORDS, SpanDedup
from varve.llm.words import Words, between_spaces, splitmix64_mix


def is_clause_boundary(prev_word, next_word):
    hashes = Words([prev_word, next_word], between_spaces()).hashes
    return (
        hashes[0] != hashes[1]
        and splitmix64_mix(hashes[:1] - hashes[1:])[0] % CLAUSE_WORDS == 0
    )


def all_spans(bounds, dedup):
    for (first, start), (last, end) in combinations(enumerate(bounds), 2):
        meets_min_length = (
            last - first >= dedup.sentences and end - start >= dedup.words
        )
        if meets_min_length or end - start >= dedup.passage_words:
            yield start, end


def brute_force_span_dedup(docs, dedup):
    """Deduplicate by checking every passage, sentence run, and clause run in a long sentence."""
    seen, cleaned = set(), []
    for doc_id, sentences in docs:
        words = re.findall(r"\S+\s*", "".join(sentences))
        bounds = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
        spans, removed = set(all_spans(bounds, dedup)), set()
        spans |= {
            (n - dedup.passage_words, n)
            for n in range(dedup.passage_words, len(words) + 1)
        }
        for start, end in pairwise(bounds):
            if end - start > dedup.passage_words:
                clause_bounds = [
                    n
                    for n in range(start + 1, end)
                    if is_clause_boundary(words[n - 1], words[n])
                ]
                spans |= set(all_spans([start, *clause_bounds, end], dedup))
        for start, end in sorted(spans):
            span = tuple("".join(words[start:end]).lower().split())
            removed |= set(range(start, end)) if span in seen else set()
            seen.add(span)
        cleaned.append(
            (doc_id, "".join(w for i, w in enumerate(words) if i not in removed))
        )
    return cleaned


def test_random_corpora_match_brute_force(frame):
    rng = random.Random(4)
    dedup = SpanDedup(sentences=3, words=7, passage_words=12)
    sentence_pool = [
        generate_text(n, (1, 1, 2, 3, 5, 13)[n % 6], "aéç漢😀") + ".!?"[n % 3]
        for n in range(11)
    ]
    sentence_pool += [
        f'"{generate_text("quoted", 2)}."',
        generate_text("heading", 2) + "\n",
    ]

    def make_sentence():
        text = (
            rng.choice(sentence_pool)
            if rng.random() < 0.8
            else generate_text(rng.random(), 4) + "."
        )
        return rng.choice([text, text.upper()]) + rng.choice([" ", "\n", " \r\n\n"])

    docs = [
        (n, [make_sentence() for _ in range(rng.randint(0, 14))]) for n in range(200)
    ]
    shuffled = rng.sample([(n, "".join(sentences)) for n, sentences in docs], len(docs))
    actual = dedup.report(frame(DOCUMENT_SCHEMA, shuffled).repartition(3)).select(
        "doc_id", "text"
    )
    assert_rows_equal(actual, brute_force_span_dedup(docs, dedup))


def test_removes_duplicate_passages_from_unpunctuated_text(frame):
    passages = [generate_text(f"passage {n}", 51 + n) for n in range(50)]
    texts = [
        f"{generate_text(n, 40)} {passages[n % 50]} {generate_text(f'after {n}', 40)}"
        for n in range(150)
    ]
    texts += [generate_text(f"clean {n}", 500) for n in range(20)] + ["again " * 200]
    deduped = dict(
        SpanDedup().apply(frame(DOCUMENT_SCHEMA, enumerate(texts))).collect()
    )
    for n, text in enumerate(texts):
        if 50 <= n < 150:
            assert deduped[n].startswith(generate_text(n, 40)) and deduped[n].endswith(
                generate_text(f"after {n}", 40)
            )
            assert len(deduped[n].split()) < 80 + SpanDedup().words
        else:
            assert deduped[n] == text


def test_removes_mid_sentence_passages_at_exact_word_boundaries(frame):
    def make_sentences(seed, *lengths):
        return ". ".join(
            generate_text(f"{seed} {n}", length) for n, length in enumerate(lengths)
        )

    length_cases = [
        (3, 47, 3),
        (15, 6, 16, 16),
        (24, 8, 8, 8, 24),
        (25, 25),
        (25, 24),
        (9,) * 40,
    ]
    rows, expected = [], []
    for n, sentence_lengths in enumerate(length_cases * 10):
        passage = make_sentences(f"passage {n}", *sentence_lengths)
        for doc_id in range(3 * n, 3 * n + 3):
            prefix = make_sentences(doc_id, 12, 1 + n % 20)
            suffix = make_sentences(f"after {doc_id}", 5, 9)
            rows.append((doc_id, f"{prefix} {passage} {suffix}."))
            should_remove = (
                doc_id > 3 * n and sum(sentence_lengths) >= SpanDedup().passage_words
            )
            expected.append(
                (doc_id, f"{prefix} {suffix}.") if should_remove else rows[-1]
            )
    repeated_passage = make_sentences("echo", 26, 27)
    rows.append(
        (1000, f"First {repeated_passage} once. Then {repeated_passage} twice.")
    )
    expected.append((1000, f"First {repeated_passage} once. Then twice."))
    assert_rows_equal(
        SpanDedup().apply(frame(DOCUMENT_SCHEMA, rows).repartition(3)), expected
    )


def test_keeps_passage_in_first_document_only_and_handles_edge_cases(frame):
    passage = generate_text("passage", 51) + "."
    short_text = "Yes. No. Maybe so."
    long_text = "".join(f"{generate_text(n, 9)}. " for n in range(20_000))
    cases = [
        (1, f"One.\n{passage}\nTwo.", f"One.\n{passage}\nTwo."),
        (1, f"One.\n{passage}\nTwo.", f"One.\n{passage}\nTwo."),
        (2, f"Drei für. {passage} Four.", "Drei für. Four."),
        (2, "The same id, another text.", "The same id, another text."),
        (3, long_text + passage, long_text),
        (None, f"{passage} Five.", "Five."),
        *(
            (doc_id, text, text)
            for doc_id, text in enumerate([None, "", " ", short_text, short_text], 4)
        ),
    ]
    rows = [(doc_id, text) for doc_id, text, _ in cases] + [(9, f" {passage}\n")]
    deduped = SpanDedup().apply(with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows)))
    expected = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, [(n, text) for n, _, text in cases])
    )
    assert deduped.dtypes == expected.dtypes
    assert_rows_equal(deduped, expected)


def test_report_lists_removed_byte_ranges_for_sample_data(spark, tiny_dir):
    texts = dict(run_corpus_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    report = queries.texts_without_repeats(spark, tiny_dir).collect()
    assert (
        len(report) == len(texts) and 0 < sum(bool(row.removed) for row in report) < 100
    )
    for row in report:
        content = bytearray(texts[row.doc_id].encode())
        assert len(content) - row.removed_bytes == len(row.text.encode())
        for start, end in reversed(row.removed):
            del content[start:end]
        assert content.decode() == row.text
