"""Chat formatting: validate turns with a role state machine and emit segments with loss flags.

A template defines the state machine. Each role is a state that lists the roles allowed to follow
it, the markers around its text, and whether that text counts toward the training loss. Formatting
runs per turn in Spark SQL, and a conversation too long for one task is split across several.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    isnull,
    lit,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from tillwatch.llm.tables import whole_text
from tillwatch.operators.ordered import OrderedGroups, lead_value, lag_value, row_number


@dataclass(frozen=True)
class Role:
    """A chat role: one state in the template's state machine."""

    opening: str
    closing: str
    then: tuple[str, ...]
    """The roles allowed in the next turn."""
    starts: bool = False
    ends: bool = False
    loss: bool = False
    """Whether the text counts toward the training loss."""
    closing_loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template that defines how conversations are serialized.

    Control strings in message text are escaped with a backslash after their first character, even
    if they already have backslashes there. This prevents marker injection and leaves all other text
    unchanged.
    """

    roles: Mapping[str, Role]
    controls: tuple[str, ...]
    """Control strings reserved for the template. Every marker must contain one."""
    beginning: str
    stranger: tuple[str, str, str]
    """Markers for an unknown role: before its name, before its text, and after its text."""

    def __post_init__(self):
        first_chars = {control[0] for control in self.controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or first_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "control strings cannot overlap, be one character or hold backslashes"
            )
        markers = [
            marker for r in self.roles.values() for marker in (r.opening, r.closing)
        ]
        for marker in [*markers, *self.stranger]:
            if not any(control in marker for control in self.controls):
                raise ValueError(f"a text could fake the marker {marker!r}")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_initial(), r"$1\\")

    def unescape(self, text: str) -> str:
        return re.sub(self._control_initial() + r"\\", r"\1", text)

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse ``(role, text)`` turns from a formatted conversation in arbitrary chunks."""
        patterns = {
            name: f"{re.escape(role.opening)}()(.*?){re.escape(role.closing)}"
            for name, role in self.roles.items()
        }
        patterns[None] = "(.*?)".join(map(re.escape, self.stranger))
        buffer, prefix = "", re.escape(self.beginning)

        def match_turn(start: int) -> tuple[str | None, re.Match] | None:
            for name, pattern in patterns.items():
                if match := re.compile(prefix + pattern, re.DOTALL).match(
                    buffer, start
                ):
                    return name, match
            return None

        for chunk in chunks:
            buffer, consumed = buffer + chunk, 0
            while turn_match := match_turn(consumed):
                name, match = turn_match
                yield name or self.unescape(match[1]), self.unescape(match[2])
                consumed, prefix = match.end(), ""
            buffer = buffer[consumed:]
        if buffer:
            raise ValueError(f"not a turn: {buffer[:80]!r}")

    def _control_initial(self) -> str:
        """Build a regex, valid in Java and Python, capturing a control string's first character."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
        )
        return f"({'|'.join(patterns)})"


INSTRUCTION_TEMPLATE = Template(
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", then=("user",), starts=True),
        "user": Role("[INST]", "[/INST]", then=("assistant",), starts=True),
        "assistant": Role(
            "[ANSWER]", "</s>", then=("user", "tool"), ends=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", then=("assistant", "tool")),
    },
    controls=(
        *("<s>", "</s>", "[SYSTEM]", "[/SYSTEM]", "[INST]", "[/INST]", "[ANSWER]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[TEXT]", "[/TEXT]"),
    ),
    beginning="<s>",
    stranger=("[ROLE]", "[TEXT]", "[/TEXT]"),
)


def _lookup_role(template: Template, role: Column) -> Column:
    """Return the template's entry for a role as a struct, or null if the role is unknown."""
    entries = []
    for name, state in template.roles.items():
        fields = vars(state) | {"then": lit(list(state.then)).cast("array<string>")}
        entries += lit(name), struct(
            *(lit(v).alias(field) for field, v in fields.items())
        )
    return try_element_at(create_map(*entries), role)


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, one output row per input row.

    The result has ``conv_id``, ``position`` (consecutive from 0), ``role``, ``segments`` as
    ``(text, loss)`` structs, and the turn-order ``violation``, if any. Concatenating the segments
    of a conversation in order gives its formatted text. Invalid turns are flagged but still
    formatted.

    A null text or role is treated as empty. Unknown roles are written by name and excluded from the
    loss. Null turns sort first; ties and duplicate rows are kept and ordered by role and text. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input gives an
    empty result.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    numbered = OrderedGroups(
        normalized, ["conv_id"], ["turn", "role"], stored=True, ties=["text"]
    ).scan(number=row_number(), before=lag_value("role"), after=lead_value("role"))
    state, prev_role = col("state"), col("before")
    is_valid_transition = array_contains(
        _lookup_role(template, prev_role)["then"], col("role")
    )
    violation = (
        when(state.isNull(), "unknown_role")
        .when(prev_role.isNull() & ~state["starts"], "bad_start")
        .when(~is_valid_transition, "bad_order")
        .when(isnull("after") & ~state["ends"], "bad_end")
    )

    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), coalesce(loss, lit(False)).alias("loss"))

    name_prefix, text_prefix, text_suffix = map(lit, template.stranger)
    fallback_opening = concat(name_prefix, template.escape(col("role")), text_prefix)
    bos = when(prev_role.isNull(), template.beginning).otherwise("")
    segments = array(
        make_segment(
            concat(bos, coalesce(state["opening"], fallback_opening)), lit(False)
        ),
        make_segment(template.escape(col("text")), state["loss"]),
        make_segment(coalesce(state["closing"], text_suffix), state["closing_loss"]),
    )
    return numbered.withColumn("state", _lookup_role(template, col("role"))).select(
        "conv_id",
        (col("number") - 1).alias("position"),
        "role",
        segments.alias("segments"),
        violation.alias("violation"),
    )
