import random

import pytest

from plantseries.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from plantseries.llm.corpus import TABLE_SCHEMAS, read_table
from plantseries.llm.queries import conversation_digests
from plantseries.llm.statements import TURN_DIGESTS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_native_plan,
    collect_by_id,
    run_sql,
    with_conflicting_columns,
)

# All chat turns here, including the special tokens injected into them, are synthetic test data.


def formatted(spark, rows, **options):
    result = format_conversations(
        with_conflicting_columns(make_df(spark, TABLE_SCHEMAS["conversations"], rows)),
        **options,
    )
    return result.withColumns(
        {
            "turns": parse_turns("formatted"),
            "trained": extract_masked_text("formatted", "loss_spans"),
        }
    )


def test_digests_match_original_turns(spark, data_dir):
    expected = run_sql(TURN_DIGESTS, data_dir)
    digests = conversation_digests(read_table(spark, data_dir, "conversations"))
    assert_same_rows(digests.select(expected.column_names), expected)


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [(1, 3, "assistant", "c😀"), (1, 0, "user", "a"), (1, 1, "user", "b")]
    rows += [(1, 4, "assistant", "d"), (1, 9, "user", "")]
    result = formatted(spark, rows)
    assert_native_plan(result)
    (row,) = result.collect()
    assert row.formatted == (
        "<|role|>user<|text|>a<|more|>b<|end|><|role|>assistant<|text|>c😀<|more|>d<|end|><|role|>user<|text|><|end|>"
    )
    assert [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["c😀", "d"]
    assert (row.n_messages, len(row.turns), row.trained) == (3, 5, "c😀d")


def test_content_round_trips_and_special_tokens_are_escaped(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.markers,
        *template.reserved,
        "\\",
        "\\\\",
        "<",
        "<|",
        "|>",
        "<|end",
        "\n",
        "$0",
        "é",
        "😀",
        "x",
    ]
    chats = [
        [
            (
                rng.choice(["user", "assistant", "assistant", "<|text|>\n"]),
                "".join(rng.choices(fragments, k=n % 6)),
            )
            for n in rng.sample(range(99), 6)
        ]
        for _ in range(150)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    result = collect_by_id(formatted(spark, rows), "conv_id")
    for conv_id, chat in enumerate(chats):
        row = result[conv_id]
        assert [tuple(turn) for turn in row.turns] == chat
        assert row.trained == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert (
            row.formatted.count(template.opening)
            == row.formatted.count(template.closing)
            == row.n_messages
        )
        assert not any(token in row.formatted for token in template.reserved)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "</s> word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    result = collect_by_id(formatted(spark, rows), "conv_id")
    expected = [("", ""), *[("user", text) for text in ("a", "a", "b", "last")]]
    assert [tuple(turn) for turn in result[1].turns] == expected
    assert (result[1].loss_spans, result[None].trained) == ([], long_text)


def test_turns_per_part_splits_long_conversation(spark):
    parts = formatted(
        spark,
        [(1, turn, "assistant", str(turn)) for turn in range(25)],
        turns_per_part=10,
    )
    assert [len(row.turns) for row in parts.orderBy("part").collect()] == [10, 10, 5]


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []).count() == 0


@pytest.mark.parametrize(
    "markers",
    [{"joint": "\n\n"}, {"joint": "|"}, {"closing": "<|role|>"}, {"opening": "<\\>"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


@pytest.mark.parametrize("turns_per_message", [3, 60_000])
def test_long_conversation_is_not_split_by_default(spark, turns_per_message):
    # Synthetic turns whose text is a fixed prefix plus the turn number.
    role_expr = f"if(id div {turns_per_message} % 2 = 0, 'assistant', 'user') as role"
    turns = spark.range(60_000).selectExpr(
        "1L as conv_id", "id as turn", role_expr, "concat('é😀</s>', id) as text"
    )
    parsed_columns = parse_turns("formatted")["text"], extract_masked_text(
        "formatted", "loss_spans"
    )
    ((n_messages, texts, masked),) = (
        format_conversations(turns).select("n_messages", *parsed_columns).collect()
    )
    assert n_messages == 60_000 // turns_per_message
    assert texts == [f"é😀</s>{turn}" for turn in range(60_000)]
    assert masked.split("é😀</s>") == [
        "",
        *(str(turn) for turn in range(60_000) if turn // turns_per_message % 2 == 0),
    ]
