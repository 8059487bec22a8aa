"""Normalize chat and instruction records with different layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths, such as `messages[].role`. Each fingerprint is
resolved once to the declared layout that matches the most paths, and that layout's rules extract the turns.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.frames import with_computed_columns
from duebook.llm.words import to_python_strings

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
UNREADABLE_LAYOUT = "unreadable"
UNKNOWN_LAYOUT = "unknown"

Turn = tuple[str, str]


@dataclass(frozen=True)
class FieldRule:
    """Extracts one turn with a fixed `role` from the `text` path. An `optional` turn is skipped if it has no text.

    Any text at the `context` path is appended after a blank line.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def required(self) -> set[str]:
        return set() if self.optional else {self.text}

    def turns(self, record: Any) -> Iterator[Turn]:
        text = "\n\n".join(
            filter(
                None,
                (
                    _get_text_at_path(record, path)
                    for path in (self.text, self.context)
                    if path
                ),
            )
        )
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageRule:
    """Extracts one turn from a message with its own role field, optionally remapped through `roles`.

    The text may be a string or a list of text parts.
    """

    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> set[str]:
        return {self.role, self.text}

    def turns(self, record: Any) -> Iterator[Turn]:
        role = _get_text_at_path(record, self.role)
        parts_path = f"{self.text}[].text"
        has_parts = any(
            part is not None for part in _get_values_at_path(record, parts_path)
        )
        yield self.roles.get(role, role), _get_text_at_path(
            record, parts_path if has_parts else self.text
        )


@dataclass(frozen=True)
class ListRule:
    """Extracts turns by applying `rules` to each item of the list at `path`."""

    path: str
    rules: tuple[LayoutRule, ...]
    optional: bool = False

    def required(self) -> set[str]:
        required_rules = () if self.optional else self.rules
        return {
            f"{self.path}[].{path}"
            for rule in required_rules
            for path in rule.required()
        }

    def turns(self, record: Any) -> Iterator[Turn]:
        for item in _get_values_at_path(record, f"{self.path}[]"):
            for rule in self.rules:
                yield from rule.turns(item)


LayoutRule = FieldRule | MessageRule | ListRule
Layouts = Mapping[str, Sequence[LayoutRule]]

_SYSTEM_RULE = FieldRule("system", "system", optional=True)
_HISTORY_RULE = ListRule(
    "history",
    (FieldRule("user", "prompt"), FieldRule("assistant", "response")),
    optional=True,
)

# Layouts commonly used by public instruction and chat datasets.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_RULE, ListRule("messages", (MessageRule("role", "content"),))),
    "speakers": (
        _SYSTEM_RULE,
        ListRule(
            "conversations",
            (MessageRule("from", "value", {"human": "user", "gpt": "assistant"}),),
        ),
    ),
    "parts": (
        _SYSTEM_RULE,
        ListRule("contents", (MessageRule("role", "parts", {"model": "assistant"}),)),
    ),
    "instruction": (
        _SYSTEM_RULE,
        _HISTORY_RULE,
        FieldRule("user", "instruction", context="input"),
        FieldRule("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM_RULE,
        FieldRule("user", "instruction", context="context"),
        FieldRule("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM_RULE,
        FieldRule("user", "prompt"),
        FieldRule("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_RULE,
        _HISTORY_RULE,
        FieldRule("user", "prompt"),
        FieldRule("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_RULE,
        FieldRule("user", "question", context="context"),
        FieldRule("assistant", "answer"),
    ),
}


def with_canonical_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, *, record: str = "record"
) -> DataFrame:
    """Parse each row's JSON record and add its schema `fingerprint`, detected `layout` and extracted `turns`.

    A null role or text becomes an empty string, and non-string values are serialized as JSON. Ties between layouts go
    to the first one declared. No rows are dropped: `turns` is null when the layout is `unreadable` (null or malformed
    JSON) or `unknown`, and counting rows by fingerprint shows which layouts are worth adding. Other columns pass
    through unless an output column has the same name. Records are never truncated, and empty input returns no rows.
    """

    def parse_batch(texts: pa.Array) -> list:
        layout_cache: dict[str, str] = {}
        return list(
            zip(
                *(
                    _parse_record(text, layouts, layout_cache)
                    for text in to_python_strings(texts)
                ),
                strict=True,
            )
        )

    return with_computed_columns(
        records,
        parse_batch,
        [record],
        f"fingerprint string, layout string, turns {TURNS_SCHEMA}",
    )


def iter_field_paths(value: Any, prefix: str = "") -> Iterator[str]:
    """Recursively yield the path of every field, using `[]` in place of list indices."""
    if isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            yield path
            yield from iter_field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{prefix}[]")


def _parse_record(
    text: str, layouts: Layouts, layout_cache: dict[str, str]
) -> tuple[str | None, str, list[Turn] | None]:
    try:
        record = json.loads(text)
        paths = set(iter_field_paths(record))
    except (ValueError, RecursionError):
        return None, UNREADABLE_LAYOUT, None
    fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:32]
    if fingerprint not in layout_cache:
        layout_cache[fingerprint] = _detect_layout(paths, layouts)
    layout_name = layout_cache[fingerprint]
    turns = (
        None
        if layout_name == UNKNOWN_LAYOUT
        else [turn for rule in layouts[layout_name] for turn in rule.turns(record)]
    )
    return fingerprint, layout_name, turns


def _detect_layout(paths: set[str], layouts: Layouts) -> str:
    required = {
        name: {path for rule in rules for path in rule.required()}
        for name, rules in layouts.items()
    }
    return max(
        (name for name in required if required[name] <= paths),
        key=lambda name: len(required[name]),
        default=UNKNOWN_LAYOUT,
    )


def _get_values_at_path(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _get_text_at_path(record: Any, path: str) -> str:
    values = (value for value in _get_values_at_path(record, path) if value is not None)
    text = "".join(
        value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
        for value in values
    )
    # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()
