"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from lastknown.llm.chat import ChatTemplate, format_chats, extract_loss_text
from lastknown.llm.jobs import chat_digests
from lastknown.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

ADVERSARIAL_TOKENS = "<s> </s> [INST] [/INST] [REPLY] <<SYS>> <</SYS>> [ROLE] [/ROLE] &#91; &#38; &#10; & #60; < [ /s> 🦄 |u| |.|"
PIPE_TEMPLATE = ChatTemplate(
    "|^|", {"user": ("|u|", "|.|"), "assistant": ("|a|", "|.|")}, ("|?|", "|.|")
)


def turns(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_minimally_escapes_only_conflicting_content(spark):
    rows = [
        (1, 2, "assistant", "a[0]</s>"),
        (1, 1, "user", "a[0] < b & c"),
        (1, 3, "tool", "[x] &#91;"),
    ]
    formatted_df = format_chats(turns(spark, rows))
    (chat,) = formatted_df.collect()
    assert (
        chat.formatted
        == "<s>[INST]a[0] < b & c[/INST][REPLY]a[0]&#60;/s></s>[ROLE]tool\n&#91;x] &#38;#91;[/ROLE]"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "a[0]&#60;/s>"
    ]
    assert chat.n_escaped == 2 and not uses_python_udf(formatted_df)


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_adversarial_turns_and_roles_round_trip(spark, template):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(
            rng.choices(
                [*ADVERSARIAL_TOKENS.split(), "\n", "|", ".", "u"], k=rng.randint(0, 5)
            )
        )

    chats = {
        n: [
            (
                rng.choice([*template.roles, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for n in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    formatted = col("formatted")
    parsed_df = format_chats(turns(spark, rows[::-1]), template).select(
        "conv_id",
        template.parse(formatted),
        extract_loss_text(formatted, col("loss_spans"), template),
    )
    loss_texts = {
        conv_id: "".join(text for role, text in chat if role == "assistant")
        for conv_id, chat in chats.items()
    }
    assert sorted(parsed_df.collect()) == [
        (conv_id, chats[conv_id], loss_texts[conv_id]) for conv_id in chats
    ]


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "",
        "x<s>",
        "<s>x",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]x",
        "<s></s></s>",
    ]
    texts_df = create_small_dataframe(
        spark, [(text,) for text in [*malformed, None, "<s>"]], "text string"
    )
    assert [
        parsed
        for (parsed,) in texts_df.select(ChatTemplate().parse(col("text"))).collect()
    ] == [None] * 9 + [[]]


def test_handles_nulls_ties_duplicates_long_texts_and_long_conversations(spark):
    chats = {
        None: [(0, "user", "no ID")],
        1: [
            (0, None, None),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, "user", "last"),
        ],
        2: [
            (turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
        ],
        3: [(turn, "assistant", str(turn)) for turn in range(-5, 3_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, chat in chats.items() for turn in reversed(chat)
    ]
    input_df = with_conflicting_columns(
        turns(spark, rows), "part", "turns", "formatted", "escaping"
    )
    assert format_chats(input_df).filter("conv_id = 3").count() == 4
    digests = {row.conv_id: row[1:5] for row in chat_digests(input_df).collect()}
    for conv_id, chat in chats.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in chat)
        loss_text = "".join(text or "" for _, role, text in chat if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        assert digests[conv_id] == (len(chat), hashes[0], len(loss_text), hashes[1])


def test_empty_input_returns_no_rows(spark):
    assert format_chats(turns(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"start": "[INS"}, {"start": ""}, {"start": "&s"}, {"other": ("[INST]", "[/X]")}],
)
def test_rejects_ambiguous_templates(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
