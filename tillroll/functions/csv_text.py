"""Parse multi-record CSV text stored in a column; `from_csv` handles only a single record.

Commas separate fields, and LF, CRLF or CR end records. A field that starts with a quote extends to
the closing quote and may contain commas, line breaks and doubled quotes; text after that quote is
appended. All quantifiers are possessive, so matching takes linear time and needs no stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Make Spark's CSV reader and writer escape quotes by doubling them, with no other escape character.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_BLANK_LINES = r"(?:[ \t]*+(?:[\r\n]|\z))*+"
_RECORD = rf"\G(?:\A{_BYTE_ORDER_MARK})?+{_BLANK_LINES}(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(content: Column) -> Column:
    """Split CSV text into records, skipping a leading byte order mark and blank lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def extract_first_record(content: Column) -> Column:
    """Return the first record of `split_records` without parsing the rest, or null if none."""
    return F.nullif(F.regexp_extract(content, _RECORD, 1), F.lit(""))


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV record, quoting only where required."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(content: Column) -> Column:
    """Check whether the text ends inside a quoted field, as a truncated file might."""
    return content.contains('"') & ~content.rlike(
        rf"\A{_BYTE_ORDER_MARK}?+{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+\z"
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2)),
    ).otherwise(field)
