r"""Render conversations as training text with a loss mask, and parse them back losslessly.

A turn is rendered as `<|im_start|>`, its role, a newline, its text, `<|im_end|>` and a newline.
Special tokens begin with `<|`. To prevent text from injecting one, a backslash is inserted after
every `<` followed by zero or more backslashes and a pipe: `<|` becomes `<\|`, and `<\|` becomes
`<\\|`. Roles are percent-encoded, which leaves typical role names unchanged.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import expand_struct

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Template:
    """Turn delimiters and the roles whose text is included in the loss.

    If `loss_on_end` is set, the end delimiter of those turns is included too.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: Collection[str] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        for delimiter, other in ((self.start, self.end), (self.end, self.start)):
            if (
                not delimiter.startswith("<|")
                or "\n" in delimiter
                or delimiter in other
            ):
                raise ValueError(
                    "Marks must begin with '<|', differ and hold no line feed"
                )


def render(
    conversations_df: DataFrame,
    template: Template = Template(),
    *,
    turns: str = "turns",
) -> DataFrame:
    """Apply the chat template, adding or replacing the `formatted` and `loss_spans` columns.

    `loss_spans` holds the `start` and `end` code point offsets in `formatted` of each text included
    in the loss. A null turns array renders as an empty string, and a null role or text is treated
    as empty. Rows are processed independently, so duplicates get identical results and no shuffle
    is needed.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        header = F.concat(F.lit(template.start), F.url_encode(role), F.lit("\n"))
        rendered_turn = F.concat(header, _escape(text), F.lit(template.end + "\n"))
        loss_offset = F.when(role.isin(*template.loss_roles), F.length(header))
        return F.struct(rendered_turn.alias("whole"), loss_offset.alias("before_loss"))

    excluded_suffix_length = 1 + (0 if template.loss_on_end else len(template.end))

    @F.udf(_SPANS_SCHEMA, useArrow=True)
    def compute_loss_spans(lengths, loss_offsets):
        spans, start = [], 0
        for length, offset in zip(lengths, loss_offsets, strict=True):
            if offset is not None:
                spans.append((start + offset, start + length - excluded_suffix_length))
            start += length
        return spans

    rendered_turns = F.transform(F.coalesce(turns, F.array()), render_turn)
    lengths = F.transform(rendered_turns, lambda turn: F.length(turn["whole"]))
    result = F.struct(
        F.array_join(rendered_turns["whole"], "").alias("formatted"),
        compute_loss_spans(lengths, rendered_turns["before_loss"]).alias("loss_spans"),
    )
    return expand_struct(conversations_df, result)


def parse_rendered(
    rendered_df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Add `turns` and `loss_text`, derived only from `formatted` and `loss_spans`.

    `loss_text` is the unescaped text of all loss spans, concatenated without a separator.
    """

    def parse_turn(rendered_turn: Column) -> Column:
        header, text = (F.split(rendered_turn, "\n", 2)[index] for index in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(template.start) + 1)))
        return F.struct(role.alias("role"), _unescape(text).alias("text"))

    @F.udf("array<string>", useArrow=True)
    def extract_span_texts(formatted, spans):
        return (
            [formatted[span["start"] : span["end"]] for span in spans or ()]
            if formatted
            else []
        )

    rendered_turns = F.split(
        F.coalesce("formatted", F.lit("")), rf"\Q{template.end}\E\n"
    )
    loss_texts = F.transform(extract_span_texts("formatted", "loss_spans"), _unescape)
    return rendered_df.withColumns(
        {
            "turns": F.transform(F.array_remove(rendered_turns, ""), parse_turn),
            "loss_text": F.array_join(loss_texts, ""),
        }
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")
