"""Normalize chat records with mixed JSON layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. The
fingerprint selects a layout, a declarative mapping of fields to roles and texts. A new source
therefore only needs a new `Layout`; `count_records_by_fingerprint` shows which ones are missing.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.columns import expand_struct
from tillroll.llm.texts import sliced_udf, sanitize_text

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_RESULT_SCHEMA = f"struct<fingerprint: string, field_paths: array<string>, layout: string, turns: {TURNS_SCHEMA}>"
# Size overhead per record and per turn, so that parts with only empty texts are also bounded.
_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class TurnSpec:
    """Extracts one turn with a fixed role, joining the texts at `paths` with a blank line."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        texts = (
            _to_text(value)
            for path in self.paths
            for value in _get_values_at_path(record, path)
        )
        text = "\n\n".join(filter(None, texts))
        if text or not self.skip_if_empty:
            yield self.role, text


@dataclass(frozen=True)
class MessageListSpec:
    """Extracts one turn per object at `path`. `role` and `texts` are paths relative to the object.

    The first path in `texts` that exists is used. A missing or null role or text becomes an empty
    string, and roles not mapped in `roles` are left unchanged.
    """

    path: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.path):
            role = "".join(map(_to_text, _get_values_at_path(message, self.role)))
            values = next(
                filter(
                    None, (_get_values_at_path(message, path) for path in self.texts)
                ),
                [],
            )
            yield self.roles.get(role, role), "".join(map(_to_text, values))


@dataclass(frozen=True)
class Layout:
    """Matches records that have all paths in `requires`; `parts` defines the turns to extract.

    If `allows` is set, it lists the only extra paths a record may have. This prevents a layout
    with few required paths from matching a wider record and dropping its other fields.
    """

    name: str
    requires: tuple[str, ...]
    parts: tuple[TurnSpec | MessageListSpec, ...]
    allows: tuple[str, ...] | None = None

    def fits(self, paths: Sequence[str]) -> bool:
        extra_paths = set(paths) - set(self.requires)
        is_allowed = self.allows is None or extra_paths <= set(self.allows)
        return set(self.requires) <= set(paths) and is_allowed


_SYSTEM_TURN = TurnSpec("system", ("system", "system_prompt"), skip_if_empty=True)


def _build_prompt_response_layout(
    prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    specs = (
        _SYSTEM_TURN,
        TurnSpec("user", prompt_paths),
        TurnSpec("assistant", (response_path,)),
    )
    return Layout(
        f"{prompt_paths[0]}_{response_path}", (prompt_paths[0], response_path), specs
    )


def _build_single_turn_layout(role: str, *paths: str) -> Layout:
    return Layout(
        f"{paths[0]}_only", paths[:1], (TurnSpec(role, paths),), allows=paths[1:]
    )


# Layouts used by public chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_TURN,
            MessageListSpec("messages[]", "role", ("content[].text", "content")),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations[]",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    _build_prompt_response_layout(("instruction", "input"), "output"),
    _build_prompt_response_layout(("instruction", "context"), "response"),
    _build_prompt_response_layout(("prompt",), "completion"),
    _build_prompt_response_layout(("prompt",), "response"),
    _build_prompt_response_layout(("question",), "answer"),
    _build_prompt_response_layout(("question",), "response"),
    Layout("single_turn", ("role", "text"), (MessageListSpec("", "role", ("text",)),)),
    _build_single_turn_layout("user", "instruction", "input"),
    _build_single_turn_layout("user", "prompt"),
    _build_single_turn_layout("assistant", "output"),
    _build_single_turn_layout("assistant", "completion"),
)


def normalize_turns(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, *, column: str = "record"
) -> DataFrame:
    """Parse chat records, adding or replacing `fingerprint`, `field_paths`, `layout` and `turns`.

    `column` holds a JSON string or a struct. Null fields are treated as present with empty text,
    and other non-string values are serialized as JSON. Records that are null, are invalid JSON or
    match no layout are kept with null `layout` and `turns`. Rows are processed independently, so
    duplicates get identical results and no shuffle is needed.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            layout_cache: dict[str, Layout | None] = {}
            yield pa.array(
                [_convert_record(x, layouts, layout_cache) for x in batch.to_pylist()],
                arrow_type,
            )

    if df.schema[column].dataType.typeName() == "struct":
        record_json = F.make_valid_utf8(
            F.to_json(column, {"ignoreNullFields": "false"})
        )
    else:
        record_json = sanitize_text(column)
    return expand_struct(df, sliced_udf(convert_batches, _RESULT_SCHEMA)(record_json))


def count_records_by_fingerprint(normalized_df: DataFrame) -> DataFrame:
    """Return the `records` count for each `fingerprint`, with its `field_paths` and `layout`."""
    return normalized_df.groupBy("fingerprint", "field_paths", "layout").agg(
        F.count("*").alias("records")
    )


def group_conversations(
    normalized_df: DataFrame,
    *,
    key: str = "conv_id",
    position: str = "turn",
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Group conversations that span multiple records into (`key`, `part`, `turns`) rows.

    Records are ordered by `position`, nulls last, with ties broken by role and text. Duplicates
    are preserved, records without turns contribute none, and null keys form a single conversation.
    Other columns are ignored.

    Each conversation is one row with `part` 0 unless it exceeds `part_bytes`. Larger ones are
    split at record boundaries into rows with increasing `part`, so no conversation has to fit in
    memory. Concatenating the formatted parts gives the full formatted conversation. All parts of
    a conversation are in the same partition.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be at least 1")

    def add_turn_size(acc: Column, turn: Column) -> Column:
        role_size, text_size = (
            F.zeroifnull(F.octet_length(turn[name])) for name in ("role", "text")
        )
        return acc + role_size + text_size + _OVERHEAD_BYTES

    records_df = normalized_df.select(
        F.col(key).alias("key"),
        F.isnull(position).alias("unplaced"),
        F.col(position).alias("position"),
        F.coalesce("turns", F.array()).alias("turns"),
    )
    sort_cols = ["unplaced", "position", "turns"]
    window = (
        Window.partitionBy("key")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_size = F.aggregate(
        "turns", F.lit(_OVERHEAD_BYTES).cast("bigint"), add_turn_size
    )
    turns = F.flatten(F.sort_array(F.collect_list(F.struct(*sort_cols)))["turns"])
    return (
        records_df.withColumn(
            "part", F.floor(F.zeroifnull(F.sum(record_size).over(window)) / part_bytes)
        )
        .groupBy("key", "part")
        .agg(turns)
        .toDF(key, "part", "turns")
    )


def _convert_record(
    record_json: str | None,
    layouts: Sequence[Layout],
    layout_cache: dict[str, Layout | None],
) -> tuple:
    try:
        record = json.loads(record_json or "")
        paths = sorted({_to_text(path) for path in _iter_field_paths(record, "")})
    except (ValueError, RecursionError):
        return None, None, None, None
    fingerprint = hashlib.blake2b(json.dumps(paths).encode(), digest_size=8).hexdigest()
    if fingerprint not in layout_cache:
        matching_layouts = (layout for layout in layouts if layout.fits(paths))
        layout_cache[fingerprint] = next(matching_layouts, None)
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, paths, None, None
    turns = [turn for spec in layout.parts for turn in spec.turns(record)]
    return fingerprint, paths, layout.name, turns


def _iter_field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, list):
        for item in value:
            yield from _iter_field_paths(item, f"{path}[]")
    elif isinstance(value, dict):
        for name, item in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _iter_field_paths(item, child_path)


def _get_values_at_path(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _to_text(value: Any) -> str:
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()
