"""Tests for chat formatting: turn order, loss masks and round trips. All turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from starloom.llm.chat import (
    START,
    ChatTemplate,
    Role,
    format_conversations,
    audit_formatted_conversations,
)
from tests.support import (
    index_by_key,
    evaluate_expression,
    get_final_plan,
    make_df,
    get_shuffles,
    to_sorted_tuples,
)

TEMPLATE = ChatTemplate()
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
EDGE_CASE_FRAGMENTS = [
    "</s>",
    "[INST]",
    "<|turn|>",
    "<|text|>",
    "&",
    "&#60;",
    "&#38;",
    "/s>",
    "<",
    "\n",
    "é😀",
]


def make_conversations_df(spark, rows):
    turns = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return turns.withColumns(
        dict.fromkeys(["position", "segment", "valid", "_range"], lit("x"))
    )


def generate_edge_case_text(rng):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)))


def plainly_escaped(text):
    escape_pattern = r"&|(?=</s>|\[INST\]|<\|turn\|>|<\|text\|>)."
    return re.sub(escape_pattern, lambda match: f"&#{ord(match[0])};", text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_delimit_turns_and_set_loss_only_on_assistant_text(spark):
    rows = [(1, 7, "assistant", "</s> & done"), (1, 3, "user", "[INST] hi")]
    examples = format_conversations(make_conversations_df(spark, rows))
    assert list(map(tuple, examples.first().segments)) == [
        ("<|turn|>user<|text|>", False),
        ("&#91;INST] hi", False),
        ("</s>", False),
        ("<|turn|>assistant<|text|>", False),
        ("&#60;/s> &#38; done", True),
        ("</s>", False),
    ]
    plan = get_final_plan(audit_formatted_conversations(examples))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_state_machine_finds_first_out_of_order_turn(spark):
    expected = {
        "ua": (True, None),
        "suaua": (True, None),
        "uau": (False, None),
        "s": (False, None),
        "aua": (False, 0),
        "uuaa": (False, 1),
        "uasua": (False, 2),
        "uta": (False, 1),
        "ua-ua": (False, 2),
    }
    rows = [
        (n, t, ROLES[r], "x")
        for n, sequence in enumerate(expected)
        for t, r in enumerate(sequence)
    ]
    examples = format_conversations(make_conversations_df(spark, rows))
    actual = to_sorted_tuples(examples, "conv_id", "valid", "first_illegal")
    assert [row[1:] for row in actual] == list(expected.values())


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(1)
    texts = [generate_edge_case_text(rng) for _ in range(2000)]
    escaped = evaluate_expression(spark, TEMPLATE.escape, texts)
    assert escaped == list(map(plainly_escaped, texts))
    assert not any(
        control in text for text in escaped for control in EDGE_CASE_FRAGMENTS[:4]
    )
    assert evaluate_expression(spark, TEMPLATE.unescape, escaped) == texts


def test_edge_case_and_skewed_conversations_round_trip(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    roles = [*ROLES.values(), "</s><|text|>"]
    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(40)]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            rng.choice([None, generate_edge_case_text(rng)]),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (1, 1, "assistant", "long </s> " * 200_000)]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (t is None, t, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        ]
        conv_rows.sort(key=lambda turn: (*turn[:3], plainly_escaped(turn[3])))
        turns = [turn[2:] for turn in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    audit = audit_formatted_conversations(
        format_conversations(make_conversations_df(spark, rows))
    )
    assert {row[0]: row[1:5] for row in to_sorted_tuples(audit)} == expected


def test_supports_custom_template_and_chunking(spark):
    roles = {
        "ask": Role((START, "done"), "open"),
        "tell": Role(("open",), "done", loss=True),
    }
    template = ChatTemplate(
        "[B]", "[M]", "[E]", (), roles, ("done",), loss_on_turn_end=True
    )
    rows = [(1, turn, ("ask", "tell")[turn % 2], str(turn)) for turn in range(4)]
    examples = index_by_key(
        format_conversations(make_conversations_df(spark, rows), template, 2), "chunk"
    )
    assert (
        examples[1]["formatted"] == "[B]ask[M]2[E][B]tell[M]3[E]"
        and examples[1]["valid"]
    )
    assert [
        segment["text"] for segment in examples[0]["segments"] if segment["loss"]
    ] == ["1", "[E]"]


@pytest.mark.parametrize("turn_end", ["", "END", "<|turn|>", "<<SYS>>", "<&>"])
def test_rejects_markers_vulnerable_to_injection(turn_end):
    with pytest.raises(ValueError, match="control strings"):
        replace(TEMPLATE, turn_end=turn_end)


def test_text_is_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    examples = format_conversations(
        make_conversations_df(spark, [(1, 1, "user", "hi")])
    )
    assert (
        sum(
            bool({"text", "segments", "buf"} & columns)
            for columns, _ in get_shuffles(examples)
        )
        == 1
    )


def test_empty_input_produces_no_examples(spark):
    assert audit_formatted_conversations(
        format_conversations(make_conversations_df(spark, []))
    ).isEmpty()
