"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql.functions import col, lit

from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, table
from viewtally.llm.chat import format_chats, extract_loss_texts, parse_turns, text_parts

LEAF_PART_FIELDS = (
    "type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int"
)
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<struct<{LEAF_PART_FIELDS},parts:array<struct<{LEAF_PART_FIELDS}>>>>"


def round_trip_chats(spark, rows, **options):
    turns_df = table(spark, rows, "conv_id long, turn long, role string, text string")
    turns_df = turns_df.withColumns(
        {"parts": text_parts(col("text")), "section": lit(1), "run": lit(1)}
    )
    return (
        format_chats(turns_df, **options)
        .withColumn("turns", parse_turns(col("text")))
        .withColumn("losses", extract_loss_texts(col("text"), col("loss_spans")))
        .orderBy("conv_id", "section")
        .collect()
    )


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    document_part = {
        "type": "document",
        "uri": "a.pdf",
        "pages": 2,
        "parts": [{"text": "p1"}, {"type": "image", "uri": "fig"}],
    }
    user_parts = [
        {"text": "🙂 <ima"},
        {"text": "ge/>"},
        {"type": "image", "uri": "b.png", "width": 513, "height": 9},
        document_part,
    ]
    assistant_parts = [
        {"text": "Hear"},
        {"type": "audio", "seconds": 1.5},
        None,
        {"text": "it"},
        {"type": "video"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (chat,) = format_chats(table(spark, rows, TYPED_TURNS_SCHEMA)).collect()
    assert chat.text == (
        "<turn>user\n🙂 &lt;image/><image/><document/>p1<image/></turn>\n"
        "<turn>assistant\nHear<audio/>it<file/></turn>\n"
        "<turn>user\n</turn>\n"
    )
    assert [attachment[1:] for attachment in chat.attachments] == [
        ("image", "b.png", 512),
        ("document", "a.pdf", 1536),
        ("image", "fig", 256),
        ("audio", None, 50),
        ("file", None, 1),
    ]
    assert all(
        chat.text.startswith(f"<{attachment.kind}/>", attachment.start)
        for attachment in chat.attachments
    )
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "Hear",
        "it",
    ]
    assert (chat.n_turns, chat.attachment_tokens) == (3, 2355)


def test_adversarial_and_edge_case_texts_round_trip(spark):
    rng = random.Random(10)
    fragments = [
        "<turn>",
        "</turn>",
        "\n",
        "<",
        "turn>",
        "&",
        "amp;",
        "lt;",
        "#10;",
        "<file/>",
        "\\",
        "$1",
        "assistant",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 20_000)]
    )
    rows = [
        (n // 5, n, rng.choice(["user", "assistant", None, texts[n - 1]]), text)
        for n, text in enumerate(texts)
    ]
    chats = round_trip_chats(spark, rng.sample(rows, len(rows)))
    assert [turn for chat in chats for turn in chat.turns] == [
        (role or "", text or "") for _, _, role, text in rows
    ]
    expected_loss_texts = [
        text for _, _, role, text in rows if role == "assistant" and text
    ]
    assert [text for chat in chats for text in chat.losses] == expected_loss_texts


def test_splits_long_conversation_into_ordered_sections(spark):
    numbered_rows = [(None, n, "user", f"{n:03}") for n in range(-20, 200)]
    unnumbered_rows = [(None, None, "user", f"late {n}") for n in range(200)]
    chats = round_trip_chats(
        spark, [*unnumbered_rows, *numbered_rows, numbered_rows[-1]], section_turns=10
    )
    texts = [turn.text for chat in chats for turn in chat.turns]
    assert max(chat.n_turns for chat in chats) < 25
    assert texts[:221] == [row[3] for row in [*numbered_rows, numbered_rows[-1]]]
    assert sorted(texts[221:]) == sorted(row[3] for row in unnumbered_rows)


def test_breaks_ties_by_content_and_handles_empty_input(spark):
    (chat,) = round_trip_chats(
        spark, [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "assistant", "c")]
    )
    assert [turn.text for turn in chat.turns] == ["c", "a", "b"]
    assert round_trip_chats(spark, []) == []
