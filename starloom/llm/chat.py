"""Format conversations for training using only built-in Spark expressions.

A conversation consists of the rows sharing a ``conv_id``, with ``turn``, ``role`` and ``text``. A
template defines the special tokens, the roles included in the loss, and a finite-state machine
over roles.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from starloom.llm.rows import with_position
from starloom.operators.frames import create_literal_map, named_struct
from starloom.operators.joins import lookup_join

START = "start"
# The state after a role that the template doesn't define. It has no outgoing transitions.
UNKNOWN = "unknown"

# Bracketed tokens can't overlap, so none can form across the boundary of a text and a token.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]")


@dataclass(frozen=True)
class Role:
    """A role's allowed states, its next state, and whether its text is included in the loss."""

    speaks_in: tuple[str, ...]
    leads_to: str
    loss: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role(speaks_in=(START,), leads_to="briefed"),
        "user": Role(speaks_in=(START, "briefed", "answered"), leads_to="asked"),
        "assistant": Role(speaks_in=("asked",), leads_to="answered", loss=True),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``."""

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    # Additional strings that the tokenizer would treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    final_states: tuple[str, ...] = ("answered",)
    # Whether the loss mask also covers ``turn_end`` for turns included in the loss.
    loss_on_turn_end: bool = False

    def __post_init__(self):
        tokens = self._controls()
        if len(set(tokens)) < len(tokens) or not all(
            map(_SPECIAL_TOKEN_PATTERN.fullmatch, tokens)
        ):
            raise ValueError(
                "control strings must differ, and look like <name> or [name]"
            )

    def _controls(self) -> list[str]:
        return [self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def _escapes(self) -> list[tuple[str, str]]:
        """Return (raw, escaped) pairs that HTML-encode ``&`` and each token's opening bracket."""
        return [(raw, f"&#{ord(raw[0])};{raw[1:]}") for raw in ["&", *self._controls()]]

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no special tokens."""
        for raw, escaped in self._escapes():
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text. This is the exact inverse of ``escape``."""
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(body: Column) -> Column:
            body = substring_index(body, self.turn_start, -1)
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return named_struct(role=self.unescape(role), text=self.unescape(text))

        bodies = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(bodies, parse_turn)


def _normalise_turns(conversations: DataFrame) -> DataFrame:
    filled = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    return conversations.select("conv_id", "turn", *filled)


def validate_order(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate each conversation's role order against the state machine, without reading text.

    ``first_illegal`` is the zero-based position of the first out-of-order turn. A conversation is
    ``valid`` if it has none and ends in a final state. The next state depends only on the role, so
    transitions are checked in parallel and a conversation of any length is spread across tasks.
    """
    order = [asc_nulls_last("turn"), "role"]
    turns = with_position(
        _normalise_turns(conversations).drop("text"), ["conv_id"], order, "position"
    )
    roles, role = template.roles, col("role")
    next_state_by_role = create_literal_map(
        {name: rule.leads_to for name, rule in roles.items()}
    )
    allowed_states = create_literal_map(
        {name: list(rule.speaks_in) for name, rule in roles.items()}
    )
    next_state = coalesce(next_state_by_role[role], lit(UNKNOWN))
    states = turns.select(
        "conv_id", (col("position") + 1).alias("position"), next_state.alias("state")
    )
    transitions = lookup_join(turns, states, ["conv_id", "position"])
    is_allowed = array_contains(allowed_states[role], coalesce("state", lit(START)))
    first_illegal = F.min(when(~is_allowed.eqNullSafe(True), col("position")))
    last_final = F.max(when(next_state.isin(*template.final_states), col("position")))
    return transitions.groupBy("conv_id").agg(
        first_illegal.alias("first_illegal"),
        (first_illegal.isNull() & last_final.eqNullSafe(F.max("position"))).alias(
            "valid"
        ),
    )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and three ``segments`` per row, without a shuffle.

    The segments are the header, the escaped text and the end token, each a struct of ``text`` and
    a ``loss`` flag.
    """
    role = col("role")
    has_loss = role.isin([name for name, rule in template.roles.items() if rule.loss])
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    segments = array(
        named_struct(text=header, loss=False),
        named_struct(text=template.escape(col("text")), loss=has_loss),
        named_struct(
            text=template.turn_end, loss=has_loss & lit(template.loss_on_turn_end)
        ),
    )
    return _normalise_turns(conversations).select(
        "conv_id", "turn", "role", segments.alias("segments")
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Build training examples with ``formatted`` text, ``segments`` and order validation results.

    By default an example holds a whole conversation, which must fit in a single Spark value. With
    ``turns_per_row``, each example is a ``chunk`` spanning that many turn numbers, so conversations
    can be any length. Invalid conversations are also formatted; filtering is left to the caller.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation,
    null turns sort last, and ties on ``turn``, including duplicates, sort by role and escaped text.
    Text is never truncated, other columns are ignored, and empty input produces no examples.
    """
    # Struct equality is null-safe for fields, so the join can reuse the aggregation's partitioning.
    join_key = struct("conv_id").alias("key")
    chunk = []
    if turns_per_row:
        chunk = [floor(col("turn") / turns_per_row).alias("chunk")]
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "segments"))
    )
    examples = (
        format_turns(conversations, template)
        .groupBy(join_key, *chunk)
        .agg(flatten(sorted_turns["segments"]).alias("segments"))
    )
    validated = (
        validate_order(conversations, template)
        .select("*", join_key)
        .join(examples, "key")
    )
    return validated.drop("key").withColumn(
        "formatted", array_join("segments.text", "")
    )


def audit_formatted_conversations(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return counts and digests of their content.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = examples.select(
        "conv_id",
        "valid",
        template.parse(col("formatted")).alias("turns"),
        template.unescape(array_join(loss_texts, "")).alias("learned"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
