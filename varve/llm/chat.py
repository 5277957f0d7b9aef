"""Format conversations as training windows that fit a token budget, with loss masks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.prefix_sums import with_prefix_sums
from varve.operators.joins import join_small_lookup
from varve.sources.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"

BYTES_PER_TOKEN = 4


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count from UTF-8 byte length, as Spark has no built-in LLM tokenizer."""
    return F.ceil(F.octet_length(text) / BYTES_PER_TOKEN)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    If a role or text contains one of these delimiters or a ``reserved`` special token, it is
    escaped with a backslash after its first character. If backslashes are already there, one more
    is added, so escaping is reversible. The first character of a delimiter or special token must
    not occur at a later position in any of them.
    """

    opening: str = "<s>"
    separator: str = "<sep>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def escape(self, text: Column) -> Column:
        """Escape the special tokens in ``text``."""
        return F.regexp_replace(text, self._first_characters(r"\\*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, self._first_characters(r"\\+") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turn structs with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.split_part(turn, F.lit(self.separator), F.lit(n)) for n in (1, 2)
            )
            role = F.substr(role, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), "")
        return F.transform(turns, parse_turn)

    def targets(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )

    def _first_characters(self, infix: str) -> str:
        """Build a regex for a special token's first character when ``infix`` and its rest follow."""
        special_tokens = (self.opening, self.separator, self.closing, *self.reserved)
        return (
            "("
            + "|".join(
                rf"\Q{token[0]}\E(?={infix}\Q{token[1:]}\E)" for token in special_tokens
            )
            + ")"
        )


@dataclass(frozen=True)
class ChatFormatter:
    """Split conversations at turn boundaries into windows of at most ``budget`` tokens.

    A conversation's leading system turn is prepended to each of its windows. Each window then
    repeats as many recent turns as fit, up to ``history_turns`` and ``history_tokens``, and adds
    new turns until the next would exceed the budget. The loss mask covers only the text of new
    assistant turns, so each is trained on once. A turn that is too long for any window is never
    truncated: it gets a window without history, whose ``tokens`` value exceeds the budget.

    A new window also starts every ``section_turns`` turns. This bounds how many turns of one
    conversation a task holds, regardless of the conversation's length.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input produces no windows, and other columns are ignored.
    """

    template: ChatTemplate = ChatTemplate()
    budget: int = 1024
    history_turns: int = 4
    history_tokens: int = 256
    section_turns: int = 512
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("a section must have more turns than the history")

    def windows(self, conversations: DataFrame) -> DataFrame:
        """Return each window's ``text`` and ``loss_spans`` (half-open code point ranges).

        ``first_turn`` is the zero-based position of the window's first new turn in conversation
        ``conv_id``. ``repeated_turns`` is the number of context turns before it in the window.
        """
        sections = self._measured(self._in_sections(conversations))
        with_spans = sections.withColumn("spans", self._spans())
        return with_spans.select(
            "conv_id", F.inline(F.transform("spans", _build_window))
        )

    def _in_sections(self, conversations: DataFrame) -> DataFrame:
        """Assign each turn a ``section``, copying turns that later sections may need as context."""
        turns = conversations.selectExpr(
            "struct(conv_id) AS conversation",
            "turn",
            *(f"ifnull({name}, '') AS {name}" for name in ("role", "text")),
        )
        size = self.section_turns
        unsplit = turns.selectExpr("*", "0L AS section", "bigint(NULL) AS place")
        oversized = materialize(
            turns.groupBy("conversation").count().filter(f"count > {size}")
        )
        if oversized.isEmpty():
            return unsplit

        numbered = with_prefix_sums(
            join_small_lookup(turns, oversized, ["conversation"]),
            _turn_order(),
            {"place": F.lit(1)},
            within=["conversation"],
        )
        context_end = (
            f"if(place = 0 AND role = '{SYSTEM}', count, place + {self.history_turns})"
        )
        section_ids = (
            f"sequence(place DIV {size}, least({context_end}, count - 1) DIV {size})"
        )
        split = numbered.selectExpr("*", f"explode({section_ids}) AS section").drop(
            "count"
        )
        return join_small_lookup(
            unsplit, oversized, ["conversation"], "left_anti"
        ).unionByName(split)

    def _measured(self, turns: DataFrame) -> DataFrame:
        """Format and collect each section's turns, with cumulative token and character counts."""
        template = self.template
        role = template.escape(F.col("role"))
        text = template.escape(F.col("text"))
        header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
        formatted = F.concat("head", text, F.lit(template.closing))

        by_section = Window.partitionBy("conv_id", "section")
        position = F.coalesce(
            "place", F.row_number().over(by_section.orderBy(*_turn_order())) - 1
        )
        running_window = by_section.orderBy("place").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        tokens = self.count_tokens(F.col("formatted"))
        chars = F.length("formatted")
        running_tokens = F.sum(tokens).over(running_window)
        running_chars = F.sum(chars).over(running_window)
        turn_struct = F.struct(
            "place",
            "role",
            "formatted",
            (running_tokens - tokens).alias("tokens_before"),
            running_tokens.alias("tokens_through"),
            (running_chars - chars).alias("chars_before"),
            (running_chars - chars + F.length("head")).alias("text_start"),
            (running_chars - len(template.closing)).alias("text_end"),
        )
        return (
            turns.selectExpr(
                "conversation.conv_id", "section", "place", "turn", "role", "text"
            )
            .withColumn("place", position)
            .withColumn("head", header)
            .withColumn("formatted", formatted)
            .select("conv_id", "section", turn_struct.alias("turn"))
            .groupBy("conv_id", "section")
            .agg(
                F.expr("sort_array(collect_list(turn)) AS turns"),
                F.expr(
                    f"int(count_if(turn.place < section * {self.section_turns})) AS lent"
                ),
            )
            .selectExpr(
                "*", f"int(turns[0].place = 0 AND turns[0].role = '{SYSTEM}') AS pinned"
            )
        )

    def _spans(self) -> Column:
        """Compute each window's history start (``since``) and first new turn (``first``)."""
        pinned = F.col("pinned")
        num_turns = F.size("turns")
        available_tokens = self.budget - pinned * _get_turn(0).tokens_through

        def start_span(first: Column) -> Column:
            def history_fits(history_start: Column) -> Column:
                token_offset = _get_turn(history_start).tokens_before
                within_limit = (
                    _get_turn(first).tokens_before - token_offset <= self.history_tokens
                )
                return within_limit & (
                    _get_turn(first).tokens_through - token_offset <= available_tokens
                )

            candidates = F.sequence(
                F.greatest(pinned, first - self.history_turns), first
            )
            history_start = F.coalesce(
                F.array_min(F.filter(candidates, history_fits)), first
            )
            return F.struct(history_start.alias("since"), first.alias("first"))

        def add_turn(spans: Column, index: Column) -> Column:
            used_tokens = (
                _get_turn(index).tokens_through
                - _get_turn(F.element_at(spans, -1).since).tokens_before
            )
            return F.when(used_tokens <= available_tokens, spans).otherwise(
                F.array_append(spans, start_span(index))
            )

        start = F.greatest("lent", pinned)
        remaining_indices = F.slice(
            F.sequence(F.lit(0), num_turns - 1), start + 2, num_turns
        )
        return F.aggregate(remaining_indices, F.array(start_span(start)), add_turn)


def _build_window(span: Column, number: Column) -> Column:
    """Build one training window from its section's turns."""
    pinned = F.col("pinned")
    end = F.coalesce(F.get("spans", number + 1).first, F.size("turns"))
    window_turns = F.concat(
        _slice_turns(F.lit(0), pinned), _slice_turns(span.since, end)
    )
    is_first = (number == 0) & (F.col("section") == 0)

    def count_skipped(field: str) -> Column:
        return F.zeroifnull(_get_turn(span.since)[field] - _get_turn(pinned)[field])

    def build_loss_span(turn: Column) -> Column:
        bounds = {"start": turn.text_start, "end": turn.text_end}
        return F.struct(
            *(
                (offset - count_skipped("chars_before")).alias(name)
                for name, offset in bounds.items()
            )
        )

    assistant_turns = F.filter(
        _slice_turns(span.first, end), lambda turn: turn.role == ASSISTANT
    )
    return F.struct(
        F.when(is_first, 0).otherwise(_get_turn(span.first).place).alias("first_turn"),
        F.when(is_first, 0)
        .otherwise(pinned + span.first - span.since)
        .alias("repeated_turns"),
        (_get_turn(end - 1).tokens_through - count_skipped("tokens_before")).alias(
            "tokens"
        ),
        F.array_join(window_turns.formatted, "").alias("text"),
        F.transform(assistant_turns, build_loss_span).alias("loss_spans"),
    )


def _get_turn(index: Column | int) -> Column:
    return F.get("turns", index)


def _slice_turns(start: Column, end: Column) -> Column:
    return F.slice("turns", start + 1, end - start)


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]
