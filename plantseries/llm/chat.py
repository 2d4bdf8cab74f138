"""Format conversations as training text with a loss mask and parse them back, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.llm.corpus import null_to_empty
from plantseries.llm.expressions import in_blocks, let, array_cumsum

_MESSAGES = "array<struct<role: string, texts: array<string>>>"
# F.aggregate copies its accumulator at every step, so limit the number of turns in each fold.
_TURNS_PER_FOLD = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each message as ``opening`` + role + ``heading`` + text + ``closing``.

    ``joint`` separates the texts of merged turns. These four markers and the ``reserved`` strings are control
    strings. To prevent markup injection, a control string inside a role or text is escaped with a backslash after
    its first character, and existing backslashes are doubled.
    """

    opening: str = "<|role|>"
    heading: str = "<|text|>"
    joint: str = "<|more|>"
    closing: str = "<|end|>"
    # Control strings of widely used tokenizers and templates.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        for (i, left), (j, right) in product(enumerate(self.markers), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[start:]) for start in range(1, len(left))
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} overlap, so texts could not be read back."
                )

    @property
    def markers(self) -> tuple[str, ...]:
        """The control strings that this template writes."""
        return self.opening, self.heading, self.joint, self.closing

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        control_pattern = "|".join(map(_quote_regex, (*self.markers, *self.reserved)))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``formatted`` text per conversation.

    Consecutive turns with the same role are merged into one message, and ``n_messages`` is the message count.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text from
    ``trained_roles`` within ``formatted``.

    Each conversation is collected into a single value, so it must fit in one task's memory. If it might not, set
    ``turns_per_part`` to shuffle and render each range of that many turn numbers separately, as a numbered ``part``.

    Null roles and texts are treated as empty strings, and null turn numbers sort last. Ties on turn number are broken
    by role, then text, and duplicate rows are kept. Rows with a null id form one conversation. Long texts are not
    truncated, other columns are ignored, and empty input produces no rows.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    conversations = (
        turns.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    def build_result(flat_turns: Column, rendered_turns: Column) -> Column:
        return F.struct(
            F.concat(F.array_join(rendered_turns, ""), F.lit(template.closing)).alias(
                "formatted"
            ),
            _compute_loss_spans(flat_turns, rendered_turns, trained_roles).alias(
                "loss_spans"
            ),
            F.size(F.array_remove(flat_turns["opens"], False))
            .cast("long")
            .alias("n_messages"),
        )

    messages = F.flatten(
        F.transform(
            in_blocks("turns", _TURNS_PER_FOLD), lambda block: _merge(block, template)
        )
    )
    result = let(
        let(messages, _flatten_messages),
        lambda flat_turns: let(
            _render_turns(flat_turns, template), partial(build_result, flat_turns)
        ),
    )
    return conversations.select("conv_id", "part", F.inline(F.array(result)))


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, splitting merged messages into turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(
            F.substr(header_and_body[0], F.lit(len(template.opening) + 1))
        )
        texts = F.split(header_and_body[1], _quote_regex(template.joint))
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = F.array_remove(F.split(formatted, _quote_regex(template.closing)), "")
    return F.flatten(
        F.transform(
            messages,
            lambda message: let(
                F.split(message, _quote_regex(template.heading)), parse_message
            ),
        )
    )


def extract_masked_text(
    formatted: Column | str,
    spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    # Substring lookups scan from the start of the string, so adjacent spans are grouped to share one scan.
    def extract_block_texts(block: Column) -> Column:
        block_start = block[0]["start"]
        last_span = F.element_at(block, -1)

        def slice_spans(block_text: Column) -> Column:
            return F.transform(
                block,
                lambda span: F.substring(
                    block_text, span["start"] - block_start + 1, span["length"]
                ),
            )

        return let(
            F.substring(
                formatted,
                block_start + 1,
                last_span["start"] + last_span["length"] - block_start,
            ),
            slice_spans,
        )

    masked_text = F.array_join(
        F.flatten(F.transform(in_blocks(spans), extract_block_texts)), ""
    )
    return template.unescape(F.when(F.size(spans) == 0, "").otherwise(masked_text))


def _merge(turns: Column, template: ChatTemplate) -> Column:
    def build_message(role: Column, texts: Column) -> Column:
        return F.struct(role.alias("role"), texts.alias("texts"))

    def merge_or_append(messages: Column, message: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        merged = F.concat(
            preceding,
            F.array(
                build_message(
                    message["role"], F.concat(last["texts"], message["texts"])
                )
            ),
        )
        return F.when(last["role"] == message["role"], merged).otherwise(
            F.concat(messages, F.array(message))
        )

    single_turn_messages = F.transform(
        turns,
        lambda t: build_message(
            template.escape(t["role"]), F.array(template.escape(t["text"]))
        ),
    )
    return F.aggregate(single_turn_messages, F.array().cast(_MESSAGES), merge_or_append)


def _flatten_messages(messages: Column) -> Column:
    """Flatten messages into turns with ``role``, ``text`` and an ``opens`` flag marking each message's first turn.

    A message that spans two folds is flagged only once.
    """

    def flatten_message(message: Column, message_index: Column) -> Column:
        role_changed = ~F.get(messages, message_index - 1)["role"].eqNullSafe(
            message["role"]
        )

        def build_turn(text: Column, text_index: Column) -> Column:
            return F.struct(
                (role_changed & (text_index == 0)).alias("opens"),
                message["role"].alias("role"),
                text.alias("text"),
            )

        return F.transform(message["texts"], build_turn)

    return F.flatten(F.transform(messages, flatten_message))


def _render_turns(flat_turns: Column, template: ChatTemplate) -> Column:
    """Prefix each turn's text with its template markers."""

    def render_turn(turn: Column, index: Column) -> Column:
        closing = F.when(index > 0, template.closing).otherwise("")
        header = F.concat(
            closing, F.lit(template.opening), turn["role"], F.lit(template.heading)
        )
        return F.concat(
            F.when(turn["opens"], header).otherwise(template.joint), turn["text"]
        )

    return F.transform(flat_turns, render_turn)


def _compute_loss_spans(
    flat_turns: Column, rendered_turns: Column, trained_roles: Sequence[str]
) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        length = F.length(turn["text"])
        span = F.struct((end - length).alias("start"), length.alias("length"))
        return F.when(turn["role"].isin(*trained_roles), span)

    return F.array_compact(
        F.zip_with(
            flat_turns, array_cumsum(F.transform(rendered_turns, F.length)), build_span
        )
    )


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
