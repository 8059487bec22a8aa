"""Render conversations as training text with a loss mask, in a format that round-trips to exactly the same turns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide
from duebook.llm.chat_layouts import TURNS_SCHEMA, Turn
from duebook.llm.frames import with_computed_columns
from duebook.llm.spans import SPANS_SCHEMA
from duebook.operators.ordering import running_totals

Span = tuple[int, int]

ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

# Conversations are split into parts of about this size. Each turn adds a fixed overhead so that empty turns count too.
PART_BYTES = 1 << 18
TURN_BYTES = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's control tokens: `begin` starts a conversation, and `marks` open and close each role's turns.

    A role missing from `marks` is written by name. `other` holds the tokens placed before the name, after the name and
    after the text.

    Text is escaped by doubling backslashes and inserting one after the first character of each control token. For
    example, `</s>` becomes `<\\/s>`, which neither `parse` nor a tokenizer can mistake for the real token.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len(
            {self.other[0], *(opening for opening, _ in self.marks.values())}
        ) <= len(self.marks):
            raise ValueError("every role needs an opening mark of its own")
        for token in self.controls:
            suffixes = [token[start:] for start in range(1, len(token))]
            other_tokens = [other for other in self.controls if other != token]
            overlaps = any(
                other.startswith(suffix)
                for suffix in suffixes
                for other in self.controls
            )
            if (
                not suffixes
                or "\\" in token
                or overlaps
                or any(token in other for other in other_tokens)
            ):
                raise ValueError(
                    f"{token!r} is too short, holds a backslash or overlaps a control string"
                )

    @cached_property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(token for pair in self.marks.values() for token in pair),
            }
        )

    @cached_property
    def _escapes(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    @cached_property
    def _splits(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def escape(self, text: str) -> str:
        return self._escapes.sub(r"\g<0>\\", text)

    def render(
        self, turns: Sequence[Turn], continued: bool = False
    ) -> tuple[str, list[Span]]:
        """Return the formatted text and its loss mask: the half-open code point spans of `trained_role`'s text."""
        begin = "" if continued else self.begin
        fragments = [begin]
        loss_mask = []
        length = len(begin)
        role_prefix, role_suffix, end_token = self.other
        for role, text in turns:
            opening, closing = self.marks.get(role) or (
                role_prefix + self.escape(role) + role_suffix,
                end_token,
            )
            body = self.escape(text)
            start = length + len(opening)
            if role == self.trained_role:
                loss_mask.append((start, start + len(body)))
            fragments += [opening, body, closing]
            length = start + len(body) + len(closing)
        return "".join(fragments), loss_mask

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by `render` back into turns."""
        roles = {opening: role for role, (opening, _) in self.marks.items()}
        fragments = self._splits.split(formatted.removeprefix(self.begin))
        token_text_pairs = zip(
            fragments[1::2], map(unescape, fragments[2::2]), strict=True
        )
        turns = []
        for opening, text in token_text_pairs:
            turns.append(
                (roles[opening], text)
                if opening in roles
                else (text, next(token_text_pairs)[1])
            )
            next(token_text_pairs)
        return turns


def unescape(text: str) -> str:
    return ESCAPE_PATTERN.sub(r"\1", text)


BRACKET_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "</s>"),
)


def collect_turns(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into one `turns` array per conversation `part`.

    A part exceeds `part_bytes` by at most its last turn, so no row or task has to hold an unbounded conversation. Part
    numbers increase from 0, with gaps after long turns. `whole` is true if a part contains its entire conversation.

    Null roles and texts become empty strings, null turn numbers sort last, and ties are broken by role and then text.
    Duplicate rows are kept as separate turns, and rows with a null id form one conversation. Other columns are ignored.
    """
    normalized = df.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_size = F.octet_length("role") + F.octet_length("text") + TURN_BYTES
    with_offsets = running_totals(
        normalized,
        "conv_id",
        ["turn", "role", "text"],
        {"end": turn_size},
        size="length",
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", F.struct("role", "text").alias("said")))
    )
    parts = with_offsets.groupBy(
        "conv_id", integer_divide(F.col("end") - turn_size, part_bytes).alias("part")
    )
    return parts.agg(
        (F.count("*") == F.max("length")).alias("whole"),
        sorted_turns["said"].alias("turns"),
    )


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    *,
    continued: Column | None = None,
) -> DataFrame:
    """Apply the chat template to `turns`, adding the `formatted` text and a `loss_mask` of code point spans.

    The begin token is omitted where `continued` is true, so a conversation's parts concatenate to its full text.
    Null `turns` produce null outputs, and a null role or text is treated as empty. Other columns pass through unless
    an output column has the same name. Texts are never truncated, and empty input returns no rows.
    """

    def render_row(turns: list[dict] | None, is_continuation: bool) -> tuple:
        if turns is None:
            return None, None
        return template.render(
            [(turn["role"] or "", turn["text"] or "") for turn in turns if turn],
            is_continuation,
        )

    def render_batch(turns: pa.Array, is_continuation: pa.Array) -> list:
        return list(
            zip(
                *map(render_row, turns.to_pylist(), is_continuation.to_pylist()),
                strict=True,
            )
        )

    inputs = ["turns", F.lit(False) if continued is None else continued]
    return with_computed_columns(
        chats, render_batch, inputs, f"formatted string, loss_mask {SPANS_SCHEMA}"
    )


def parse_chats(
    chats: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Invert `format_chats`, adding `turns` and the unescaped `loss_text` covered by the mask. Nulls propagate."""

    def parse_row(text: str | None, mask: list[dict] | None) -> tuple:
        if text is None:
            return None, None
        return template.parse(text), "".join(
            unescape(text[span["start"] : span["end"]]) for span in mask or []
        )

    def parse_batch(texts: pa.Array, masks: pa.Array) -> list:
        return list(
            zip(*map(parse_row, texts.to_pylist(), masks.to_pylist()), strict=True)
        )

    return with_computed_columns(
        chats,
        parse_batch,
        ["formatted", "loss_mask"],
        f"turns {TURNS_SCHEMA}, loss_text string",
    )
