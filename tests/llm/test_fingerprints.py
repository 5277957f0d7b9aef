import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from varve.llm.fingerprints import SIGNATURE_SIZE, fingerprint, estimate_jaccard


def parse_phrases(text):
    phrases, phrase = set(), ""
    for character in text or "":
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def test_jaccard_estimate_is_exact_for_short_texts_and_approximate_for_long_texts(
    frame,
):
    long_text = generate_text(1, 3000)
    short_pairs = [
        ("abababab", "abbaabba"),
        ("é😀é😀é", "é😀"),
        ("a", ""),
        (None, ""),
        ("a", "A"),
    ]
    long_pairs = [
        (long_text, long_text),
        (long_text, generate_text(2, 3000)),
        (long_text, long_text[:12_000] + generate_text(3, 900)),
    ]
    pairs = frame("one string, other string", short_pairs + long_pairs)
    fingerprinted = pairs.withColumns(
        {"left": fingerprint("one"), "right": fingerprint("other")}
    )
    for left, right, estimate in fingerprinted.select(
        "one", "other", estimate_jaccard("left", "right")
    ).collect():
        union = parse_phrases(left) | parse_phrases(right)
        exact = (
            len(parse_phrases(left) & parse_phrases(right)) / len(union) if union else 1
        )
        is_sampled = len(union) > SIGNATURE_SIZE and left != right
        assert estimate == pytest.approx(exact, abs=0.1 if is_sampled else 1e-12)


def test_fingerprint_depends_only_on_full_text(frame):
    long_text = generate_text("book", 100_000)
    texts = [
        None,
        "",
        "some words",
        long_text,
        "some words",
        long_text + generate_text("appendix", 20_000),
        long_text,
    ]
    docs = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, [(None, text) for text in texts])
    ).repartition(3)
    rows = docs.select("text", fingerprint()).collect()
    fingerprints = {(text or "", tuple(signature)) for text, signature in rows}
    assert len(rows) == len(texts) and ("", ()) in fingerprints
    assert len(fingerprints) == len({signature for _, signature in fingerprints}) == 4
    assert max(len(signature) for _, signature in fingerprints) == SIGNATURE_SIZE


def test_empty_input_returns_no_fingerprints(frame):
    assert frame(DOCUMENT_SCHEMA, []).select(fingerprint()).collect() == []
