"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, plan
from tests.llm.corpus import with_conflicting_columns
from varve.llm.chat import ChatFormatter, ChatTemplate

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = ["<s>", "<sep>", "</s>", "[INST]", "[/INST]"]


def render(turns):
    return "".join(f"<s>{role}<sep>{text}</s>" for role, text in turns)


def reference_windows(turns, limits):
    """Build the expected windows turn by turn, counting each character as one token."""
    n_pinned = int(turns[0][0] == "system")

    def window_size(start, end):
        return len(render(turns[:n_pinned] + turns[start:end]))

    first_new = n_pinned
    while first_new == n_pinned or first_new < len(turns):
        start, end = first_new, first_new + 1
        while (
            start > max(n_pinned, first_new - limits.history_turns)
            and len(render(turns[start - 1 : first_new])) <= limits.history_tokens
            and window_size(start - 1, end) <= limits.budget
        ):
            start -= 1
        while end < len(turns) and end % limits.section_turns:
            if window_size(start, end + 1) > limits.budget:
                break
            end += 1
        targets = [text for role, text in turns[first_new:end] if role == "assistant"]
        offsets = (
            (0, 0)
            if first_new == n_pinned
            else (first_new, n_pinned + first_new - start)
        )
        yield *offsets, window_size(start, end), render(
            turns[:n_pinned] + turns[start:end]
        ), targets
        first_new = end


@pytest.mark.parametrize("section_turns", [7, 512])
def test_windows_match_reference_implementation(frame, section_turns):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "tool", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            f"{turn}é😀" * rng.choice([0, 1, 2, 5, 9, 70]),
        )
        for conv_id in [None, *range(30)]
        for turn in [*range(200 if conv_id in (3, 4) else rng.randint(0, 12)), 5, None]
    ]
    rows += [(3, -1, "system", "Be brief."), (40, 0, "system", None), rows[9], rows[9]]
    rows += [(41, 0, "user", "Go on."), (41, 1, "assistant", "and on " * 100_000)]
    formatter = ChatFormatter(
        ChatTemplate(), 150, 3, 70, section_turns, count_tokens=F.length
    )

    windows = formatter.windows(
        with_conflicting_columns(frame(TURN_SCHEMA, rows)).repartition(3)
    )

    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        filled_rows, key=lambda row: (str(row[0]), row[1] is None, *row[1:])
    )
    expected = [
        (conv_id, *window)
        for conv_id, turns in groupby(sorted_rows, lambda row: row[0])
        for window in reference_windows([row[2:] for row in turns], formatter)
    ]
    targets = formatter.template.targets(windows.text, windows.loss_spans)
    assert_rows_equal(windows.withColumn("loss_spans", targets), expected)


def test_control_tokens_in_roles_and_texts_are_escaped_and_round_trip(frame):
    rng = random.Random(1)
    fragments = [*CONTROL_TOKENS, *"<[\\/$\n", "s>", "INST]", "<\\s>", "\\\\"]
    inputs = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(300)]
    rows = [(n, 0, text, text) for n, text in enumerate(inputs)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(inputs)]
    template = ChatTemplate()
    windows = ChatFormatter().windows(frame(TURN_SCHEMA, rows))
    parsed_cols = template.parse(windows.text), template.targets(
        windows.text, windows.loss_spans
    )
    actual = windows.select("conv_id", "text", *parsed_cols).collect()
    assert len(actual) == len(inputs)
    for n, text, turns, targets in actual:
        assert (
            re.findall("|".join(map(re.escape, CONTROL_TOKENS)), text)
            == CONTROL_TOKENS[:3] * 2
        )
        assert turns == [
            (inputs[n], inputs[n]),
            ("assistant", inputs[n]),
        ] and targets == [inputs[n]]


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(spark, tiny_dir):
    plan_text = plan(
        ChatFormatter().windows(spark.read.parquet(f"{tiny_dir}/conversations.parquet"))
    )
    assert plan_text.count("Exchange") == 1 and not re.search("Python|Arrow", plan_text)


def test_empty_input_returns_no_windows(frame):
    assert ChatFormatter().windows(frame(TURN_SCHEMA, [])).isEmpty()
