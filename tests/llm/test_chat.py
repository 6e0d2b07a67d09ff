"""Tests for chat formatting. All conversations in this file are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lit

from sitebook.llm import chat, jobs
from sitebook.llm.chat import ChatTemplate
from sitebook.llm.chat_audit import audit_windows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_sample_rows
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), turns_digest, len(loss_text), loss_digest)
        )
    return expected


def test_windows_keep_system_turn_and_mask_loss_on_repeated_turns(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns = spark.createDataFrame(
        [(1, i, role, f"t{i}") for i, role in enumerate(roles)], TURNS_SCHEMA
    )
    windows = chat.format_conversations(
        turns, lambda text: lit(10), budget=40, history=20
    )
    actual = [
        (
            [text for _, text in ChatTemplate().parse(row.text)],
            [row.text[start:end] for start, end in row.loss_spans],
        )
        for row in windows.orderBy("first_turn").collect()
    ]
    assert actual == [
        (["t0", "t1", "t2", "t3"], ["t2"]),
        (["t0", "t2", "t3", "t4"], ["t4"]),
        (["t0", "t3", "t4", "t5"], []),
        (["t0", "t4", "t5", "t6"], ["t6"]),
    ]


def test_edge_case_and_adversarial_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<",
        "/turn>",
        "\\",
        "\n",
        "assistant",
        "😀",
        "$0",
        "<\\/turn>",
    ]
    roles = ["system", "user", "assistant", "assistant", None, "a\nb\\", "</turn>\n"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=8)) for _ in range(200)]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20] + [
        (-1, 0, "system", "alone"),
        (-2, 0, "system", generate_text(1, 3000)),
    ]
    rows += [
        (-2, 1, "assistant", generate_text(2, 100_000)),
        (-2, 2, "assistant", "after"),
    ]
    for row in read_sample_rows("conversations"):
        rows.append((1000 + row["conv_id"], row["turn"], row["role"], row["text"]))
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"tokens": lit("x"), "tie": lit(0)}
    )
    assert_same_rows(
        jobs.chat_report(turns).select(*AUDIT_COLUMNS), compute_expected_digests(rows)
    )


def test_skewed_conversation_is_packed_in_segments_within_token_budget(
    spark, no_broadcast
):
    template = ChatTemplate("### ", "###")
    rows = [(7, 0, "system", "be #### brief"), (8, 0, "assistant", "no system turn#")]
    rows += [
        (7, i, ("assistant", "user")[i % 2], generate_text(i, i % 7))
        for i in range(1, 6000)
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    windows = chat.format_conversations(
        turns, length, budget=300, history=80, template=template
    )
    assert_same_rows(
        audit_windows(windows, template).select(*AUDIT_COLUMNS),
        compute_expected_digests(rows),
    )
    for window in windows.filter("conv_id = 7").collect():
        assert window.n_tokens == len(window.text) <= 300
        assert template.parse(window.text)[0] == ("system", "be #### brief")
        assert window.context_turns >= 2 or window.first_turn == 0


def test_history_must_be_smaller_than_budget(spark):
    with pytest.raises(ValueError, match="history"):
        chat.format_conversations(
            spark.createDataFrame([], TURNS_SCHEMA), budget=10, history=10
        )
