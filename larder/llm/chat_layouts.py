"""Normalize chat records with different layouts into canonical turns.

A record is a JSON object. The hash of its nested field paths is its *schema fingerprint*, and each fingerprint is
resolved to a declared layout once per task. The layout defines the paths of the roles and texts, and Spark's built-in
JSON functions extract them. No shuffle is needed, so this also works on streaming DataFrames.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from xxhash import xxh3_64_hexdigest

from larder.llm.arrays import iter_strings
from larder.operators.naming import unique_column_name

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_MAX_CACHED_SCHEMAS = 100_000


def _text_at(variant: Column, path: str) -> Column:
    return try_variant_get(variant, f"$.{path}", "string")


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _system_turns(record: Column, path: str) -> Column:
    return F.filter(
        array(_turn(lit("system"), _text_at(record, path))),
        lambda turn: turn["text"] != "",
    )


@dataclass(frozen=True)
class MessageListLayout:
    """A layout with a list of messages at the dotted path ``messages``, each with a ``role`` and a ``text``.

    If ``part_text`` is set, a message's text is a list of parts, and that field of each part is concatenated.
    ``roles`` maps source roles to canonical roles. A record may also have a ``system`` prompt outside the list.
    """

    messages: str
    role: str
    text: str
    part_text: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)
    system: str = "system"

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must have to match this layout."""
        text_path = f"{self.text}[].{self.part_text}" if self.part_text else self.text
        return {f"{self.messages}[].{self.role}", f"{self.messages}[].{text_path}"}

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""

        def convert_message(message: Column) -> Column:
            role = _text_at(message, self.role)
            text = _text_at(message, self.text)
            if self.part_text:
                parts = try_variant_get(message, f"$.{self.text}", "array<variant>")
                part_texts = transform(
                    parts, lambda part: _text_at(part, self.part_text)
                )
                text = coalesce(array_join(part_texts, ""), text)
            return _turn(
                coalesce(
                    *(when(role == old, new) for old, new in self.roles.items()), role
                ),
                text,
            )

        messages = try_variant_get(record, f"$.{self.messages}", "array<variant>")
        return concat(
            _system_turns(record, self.system), transform(messages, convert_message)
        )


@dataclass(frozen=True)
class PromptReplyLayout:
    """A layout with one ``prompt`` and one ``reply``, at dotted paths.

    A record may also have a ``system`` prompt, and a ``context`` that is appended to the prompt after a blank line.
    """

    prompt: str
    reply: str
    context: str = "context"
    system: str = "system"

    def required_paths(self) -> set[str]:
        """Return the field paths that a record must have to match this layout."""
        return {self.prompt, self.reply}

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        user_text = concat_ws(
            "\n\n",
            _text_at(record, self.prompt),
            nullif(_text_at(record, self.context), lit("")),
        )
        turn_pair = array(
            _turn(lit("user"), user_text),
            _turn(lit("assistant"), _text_at(record, self.reply)),
        )
        return concat(_system_turns(record, self.system), turn_pair)


Layout = MessageListLayout | PromptReplyLayout

# Layouts common in public instruction datasets. Order matters: the first matching layout is used.
STANDARD_LAYOUTS: Mapping[str, Layout] = {
    "message_parts": MessageListLayout("messages", "role", "content", part_text="text"),
    "messages": MessageListLayout("messages", "role", "content"),
    "speakers": MessageListLayout(
        "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}
    ),
    "turns": MessageListLayout("turns", "role", "text"),
    "instruction_output": PromptReplyLayout("instruction", "output", context="input"),
    "instruction_response": PromptReplyLayout("instruction", "response"),
    "prompt_completion": PromptReplyLayout("prompt", "completion"),
    "prompt_response": PromptReplyLayout("prompt", "response"),
    "question_answer": PromptReplyLayout("question", "answer"),
}


def field_paths(record: str) -> frozenset[str]:
    """Return all field paths in a JSON record, such as ``messages[].role``, or an empty set for invalid JSON."""
    try:
        stack, paths = [("", json.loads(record))], set()
    except (ValueError, RecursionError):
        return frozenset()
    while stack:
        path, value = stack.pop()
        paths.add(path)
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key}" if path else key, child)
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return frozenset(paths - {""})


def _detect_layout(
    record: Column, layout_paths: Sequence[tuple[str, set[str]]]
) -> Column:
    """Return a struct of the record's schema ``fingerprint`` and the first matching ``layout``."""

    @arrow_udf("struct<fingerprint: string, layout: string>")
    def recognize_layout(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache = {}
        for batch in batches:
            if len(layout_cache) > _MAX_CACHED_SCHEMAS:
                layout_cache.clear()
            results = []
            for paths in map(field_paths, iter_strings(batch)):
                fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)))
                if fingerprint not in layout_cache:
                    layout_cache[fingerprint] = next(
                        (name for name, required in layout_paths if required <= paths),
                        None,
                    )
                results.append((fingerprint, layout_cache[fingerprint]))
            yield pa.array(
                results, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
            )

    return recognize_layout(record)


def with_canonical_turns(
    df: DataFrame,
    record: str = "record",
    layouts: Mapping[str, Layout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Append ``fingerprint``, ``layout`` and ``turns``, an array of (``role``, ``text``), to rows of JSON records.

    The fingerprint depends only on which fields are present, not on their order or values. Records that are null, are
    invalid JSON, have duplicate keys or match no layout are kept with null ``layout`` and ``turns``; count them by
    fingerprint to find missing layouts. Null roles and texts become empty strings, and unknown fields are ignored.
    Duplicate rows are kept, and existing columns with any of the three output names are overwritten.
    """
    schema_col = unique_column_name(df, "schema")
    parsed_col = unique_column_name(df, "parsed")
    layout_paths = [(name, layout.required_paths()) for name, layout in layouts.items()]
    matched_layout = when(col(parsed_col).isNotNull(), col(schema_col)["layout"])
    turns = reduce(
        lambda acc, name: when(
            matched_layout == name, layouts[name].turns(col(parsed_col))
        ).otherwise(acc),
        layouts,
        lit(None).cast(TURNS_SCHEMA),
    )
    return (
        df.withColumns(
            {
                schema_col: _detect_layout(col(record), layout_paths),
                parsed_col: try_parse_json(record),
            }
        )
        .withColumns(
            {
                "fingerprint": col(schema_col)["fingerprint"],
                "layout": matched_layout,
                "turns": turns,
            }
        )
        .drop(schema_col, parsed_col)
    )
