"""All chat turns in these tests are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from tests.support import create_df
from tillwatch.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Role,
    Template,
    format_conversations,
)
from tillwatch.llm.chat_audit import audit_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_HEADER_TEMPLATE = Template(
    roles={
        "user": Role("<|start|>user\n", "<|end|>\n", ("assistant",), starts=True),
        "assistant": Role(
            "<|start|>assistant\n", "<|end|>\n", (), ends=True, loss=True
        ),
    },
    controls=("<|start|>", "<|end|>", "<|role|>"),
    beginning="",
    stranger=("<|role|>", "<|start|>", "<|end|>\n"),
)


def make_conversation(conv_id, *roles):
    return [(conv_id, turn, role, "hi") for turn, role in enumerate(roles)]


def test_segments_delimit_turns_and_mask_all_but_assistant_text(spark):
    rows = [(1, 9, "assistant", "Use </s>."), (1, 2, "user", "a < b[0]\\?")]
    formatted = (
        format_conversations(create_df(spark, TURNS_SCHEMA, rows))
        .orderBy("position")
        .collect()
    )
    assert [tuple(segment) for turn in formatted for segment in turn.segments] == [
        *[("<s>[INST]", False), ("a < b[0]\\?", False), ("[/INST]", False)],
        *[("[ANSWER]", False), ("Use <\\/s>.", True), ("</s>", False)],
    ]


def test_state_machine_reports_turn_order_violations(spark):
    rows = [
        *make_conversation(1, "system", "user", "assistant", "tool", "assistant"),
        *make_conversation(2, "assistant", "user", "user", "assistant", "user"),
        *make_conversation(3, "user", "narrator", "assistant"),
    ]
    violations = format_conversations(create_df(spark, TURNS_SCHEMA, rows)).dropna()
    assert sorted(violations.select("conv_id", "position", "violation").collect()) == [
        (2, 0, "bad_start"),
        (2, 2, "bad_order"),
        (2, 4, "bad_end"),
        (3, 1, "unknown_role"),
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, ROLE_HEADER_TEMPLATE])
def test_adversarial_malformed_and_large_conversations_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "|end|>",
        "$1",
        "\n",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]<|start|>"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(1, 8)]),
            rng.choice([None, *range(400)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
            ),
        )
        for _ in range(3000)
    ]
    rows += [*rows[:50], (9, 0, "assistant", "</s> long " * 100_000)]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (-1 if turn is None else turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        expected[conv_id] = (
            len(conv_turns),
            transcript_digest,
            len(loss_text),
            loss_digest,
        )

    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS number", "1 AS state", "1 AS position"
    )
    audited = audit_conversations(format_conversations(turns, template), template)
    assert {row.conv_id: row[1:5] for row in audited.collect()} == expected


def test_rejects_templates_vulnerable_to_marker_injection():
    with pytest.raises(ValueError, match="overlap"):
        replace(
            ROLE_HEADER_TEMPLATE, controls=(*ROLE_HEADER_TEMPLATE.controls, "<<SYS>>")
        )
    with pytest.raises(ValueError, match="fake"):
        replace(ROLE_HEADER_TEMPLATE, stranger=("Role:", "<|start|>", "<|end|>"))


def test_parse_rejects_truncated_conversation():
    with pytest.raises(ValueError, match="not a turn"):
        list(INSTRUCTION_TEMPLATE.parse(["<s>[IN", "ST]a[/INST][ANSWER]b"]))


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
