"""Tests for chat turn ordering, template rendering and loss masks. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fairdays.llm import chat
from fairdays.llm.chat import INSTRUCT_TEMPLATE, START, ChatTemplate, Role
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    with_conflicting_columns,
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_formatting_adds_markers_escapes_text_and_sets_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "a\\b </s>"),
        (1, 0, "system", "Be kïnd"),
        (1, 1, "user", "[INST]"),
    ]
    [row] = chat.format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == r"<s><<SYS>>Be kïnd<</SYS>>[INST][\INST][/INST][ANSWER]a\\b <\/s></s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        r"a\\b <\/s>"
    ]
    assert row.valid


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_only_role_sequences_allowed_by_template_are_valid(spark, part_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    cases = {
        "ua": True,
        "suaua": True,
        "uau": False,
        "a": False,
        "uuaa": False,
        "uasua": False,
    }
    cases |= {"s": False, "uta": False, "ua-": False}
    rows = [
        (n, 3 * t, role_names[r], "x")
        for n, sequence in enumerate(cases)
        for t, r in enumerate(sequence)
    ]
    audit_df = chat.audit_conversations(
        chat.format_conversations(make_turns_df(spark, rows), part_turns=part_turns)
    )
    assert [row.valid for row in audit_df.orderBy("conv_id").collect()] == list(
        cases.values()
    )


def test_arbitrary_turns_round_trip_and_long_conversations_are_split(
    spread_spark, sample_dir
):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.marks, *"\\<[/]>s\n$", "INST", "\\E"]
    roles = ["user", "assistant", "system", None, "[SAYS]\\"]
    adversarial_rows = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn % 9)))
        for turn, conv_id in enumerate([-1] * 300 + [-2, -3, -4] * 200, -450)
    ]
    edge_case_rows = [(None, None, "assistant", text) for text in EDGE_CASE_TEXTS * 2]
    sample_rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_dir, "conversations")
    ]
    rows = adversarial_rows + adversarial_rows[:5] + edge_case_rows + sample_rows

    parts_df = chat.format_conversations(
        make_turns_df(spread_spark, rows), part_turns=8
    )
    assert (
        max(len(list(INSTRUCT_TEMPLATE.parse(row.text))) for row in parts_df.collect())
        == 8
    )
    assert_same_rows(
        (row[:5] for row in collect_rows(chat.audit_conversations(parts_df))),
        compute_expected_digests(rows),
    )


def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [1, 2],
        3: [0, 0, 0],
        4: [None, 0],
        5: [None],
        None: [7],
    }
    rows = [
        (conv_id, turn, "user", "x")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    parts_df = chat.format_conversations(make_turns_df(spark, rows), part_turns=2)
    expected = [
        (1, True),
        (5, True),
        (None, True),
        *2 * [(2, False), (3, False), (4, False)],
    ]
    assert_same_rows(collect_rows(parts_df.select("conv_id", "whole")), expected)


def test_audit_scans_text_column_once(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    audit_df = chat.audit_conversations(chat.format_conversations(turns_df))
    audit_df.collect()
    plan = (
        audit_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_custom_template_controls_markers_role_order_and_loss_mask(spark):
    flags = {"may_end": True, "loss_on_text": True, "loss_on_closing": True}
    bot_role = Role("<|bot|>", "<|end|>", follows=(START, "bot"), **flags)
    template = ChatTemplate({"bot": bot_role}, beginning="<|begin|>")
    [row] = chat.segment_turns(
        make_turns_df(spark, [(1, 0, "bot", "hi")]), template
    ).collect()
    expected = [
        ("<|begin|>", False),
        ("<|bot|>", False),
        ("hi", True),
        ("<|end|>", True),
    ]
    assert row.segments == expected and row.allowed and row.ends_well


@pytest.mark.parametrize("beginning", ["[INST]", "[IN", "]x", "##", "x", "a\\b"])
def test_rejects_ambiguous_markers(beginning):
    with pytest.raises(ValueError):
        ChatTemplate(INSTRUCT_TEMPLATE.roles, beginning)


def test_empty_input_returns_no_conversations(spark):
    assert chat.audit_conversations(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()
