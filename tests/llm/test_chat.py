"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.llm import chat
from hireloom.llm.tables import CONVERSATIONS
from tests.support import make_df, records, collect_tuples

MESSAGES_DDL = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_DDL}>"


def make_messages_df(spark, rows):
    turns_df = make_df(
        spark, CONVERSATIONS, [dict(zip(CONVERSATIONS.columns, row)) for row in rows]
    )
    conflicting_df = turns_df.selectExpr("*", "1 AS parts")
    return chat.turns_to_messages(conflicting_df).selectExpr(
        "*", "1 AS body", "1 AS segment", "1 AS flat"
    )


def parse_formatted_chats(formatted_df, template=chat.ChatTemplate()):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    turns_col = chat.parse_turns(text, template)
    loss_texts_col = chat.extract_loss_texts(text, spans, template)
    ordered_df = formatted_df.orderBy("conv_id", "segment")
    rows = collect_tuples(
        ordered_df, "conv_id", turns_col.alias("turns"), loss_texts_col.alias("trained")
    )
    return [
        (conv_id, [tuple(turn.values()) for turn in turns], loss_texts)
        for conv_id, turns, loss_texts in rows
    ]


def test_formats_parts_as_ordered_placeholders_with_attachments_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "c.pdf"},
        {"type": "hologram", "text": "now!"},
    ]
    rows = [
        (1, 1, "assistant", [{"type": "text", "text": "Fine"}]),
        (1, 0, "user", user_parts),
    ]
    (row,) = records(
        chat.format_chats(
            spark.createDataFrame([*rows, (1, 2, "", None)], MESSAGES_DDL)
        )
    )
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>Compare <|image|><|audio|><|document|>now!<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Fine<|im_end|><|im_start|><|im_sep|><|im_end|>"
    )
    assert [tuple(attachment.values()) for attachment in row["attachments"]] == [
        (0, 1, "image", "a.png", 4 * 256),
        (0, 2, "audio", "b.wav", 2 * 25),
        (0, 4, "document", "c.pdf", 512),
    ]
    assert row["loss_spans"] == [
        {"start": row["formatted"].index("Fine") + 1, "length": 4}
    ]
    control_tokens = 9
    role_tokens = 1 + 3
    text_tokens = 2 + 1 + 1
    assert (
        row["n_tokens"] == 1024 + 50 + 512 + control_tokens + role_tokens + text_tokens
    )


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("[INST]", "[/INST]", "</s>", "({})")],
)
def test_prevents_control_string_injection_within_and_across_parts(spark, template):
    rng = Random(1)
    fragments = [
        *template.control_strings,
        "<",
        "|im_end|>",
        "/s>",
        "&",
        "#60;",
        "&#38;",
        *"😀\\\n",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    messages = [
        (
            rng.choice(["assistant", generate_text()]),
            [generate_text(), generate_text(), generate_text()],
        )
        for _ in range(400)
    ]
    rows = [
        (0, n, role, [{"text": text} for text in texts])
        for n, (role, texts) in enumerate(messages)
    ]
    formatted_df = chat.format_chats(
        spark.createDataFrame(rows, MESSAGES_DDL), chat.PartVisitor(template)
    )
    turns = [(role, "".join(texts)) for role, texts in messages]
    loss_texts = [full_text for role, full_text in turns if role == "assistant"]
    assert parse_formatted_chats(formatted_df, template) == [(0, turns, loss_texts)]
    ((full_text,),) = collect_tuples(formatted_df, "formatted")
    delimiters = (template.turn_start, template.role_end, template.turn_end)
    assert all(
        full_text.count(token) == 400 * (token in delimiters)
        for token in template.control_strings
    )


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "é<s>" * 250_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [
        (1, 1, "assistant", ""),
        (1, 1, "assistant", ""),
        (None, 0, "assistant", long_text),
    ]
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
    ]
    assert parse_formatted_chats(chat.format_chats(make_messages_df(spark, rows))) == [
        (None, [("assistant", long_text)], [long_text]),
        (1, [*expected_turns, ("user", "last")], ["", ""]),
    ]


@pytest.mark.parametrize(
    "turns", [range(2_500), [None] * 2_500], ids=["numbered", "unnumbered"]
)
def test_splits_long_conversation_into_segments(spark, turns):
    formatted_df = chat.format_chats(
        make_messages_df(spark, [(1, n, "user", "hi") for n in turns])
    )
    assert sorted(collect_tuples(formatted_df, "segment", "n_turns")) == [
        (0, 1024),
        (1, 1024),
        (2, 452),
    ]


def test_does_not_split_short_conversation_with_sparse_turn_numbers(spark):
    formatted_df = chat.format_chats(
        make_messages_df(spark, [(1, n * 10**9, "user", "hi") for n in range(9)])
    )
    assert collect_tuples(formatted_df, "segment", "n_turns") == [(0, 9)]


def test_formatting_audit_matches_input_digests(spark):
    rng, fragments = Random(2), [
        "\ufeff",
        "😀",
        "é",
        "\n",
        "</s>",
        "&#60;",
        "<|im_end|>",
        "word ",
    ]
    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant"]),
                "".join(rng.choices(fragments, k=n % 5)),
            )
            for n in range(size)
        ]
        for conv_id, size in enumerate([1, 7, 90])
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    audit_df = chat.audit_formatting(
        chat.format_chats(make_messages_df(spark, rows), segment_turns=8)
    )
    for (conv_id, turns), actual in zip(
        chats.items(), sorted(collect_tuples(audit_df)), strict=True
    ):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual[:5] == (
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        )


def test_empty_input_returns_no_rows(spark):
    assert chat.format_chats(make_messages_df(spark, [])).isEmpty()
