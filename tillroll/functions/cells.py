"""Parse string values as dates, numbers and IDs. Unparseable values become null.

Spark's built-in casts are more lenient than the export format: they accept `2024` as a date and
digits of any script as a number. Each parser therefore validates the format before casting.
A `cell` argument is the name of a string column or a SQL expression that returns a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import AMOUNT_TYPE

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MANTISSA_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\s*+[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\s*+"

# Zero or underflowing values whose exponent makes a decimal cast fail or take minutes.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\s*+[+-]?(?:(?:0++\.?+0*+|\.0++)[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}})\s*+"


def null_if_missing(cell: str) -> Column:
    """Replace missing-value markers with null. Whitespace-only values are preserved."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"if({cell} IN ({markers}), NULL, {cell})")


def read_date(cell: str) -> Column:
    """Parse a valid `YYYY-MM-DD` date with no surrounding text; month and day may be unpadded."""
    return F.expr(_checked_cast_sql(cell, _DATE_PATTERN, "date"))


def read_date_dropping_time(cell: str) -> Column:
    """Parse a date like `read_date`, ignoring an optional trailing time component."""
    return F.expr(
        _checked_cast_sql(cell, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", "date")
    )


def read_number(cell: str) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to two decimal places."""
    return F.expr(_parse_number_sql(cell))


def read_quantity(cell: str) -> Column:
    """Parse a number that is whole after rounding to two places: `3.0` is 3, `1.5` is null."""
    integer_sql = _checked_cast_sql(cell, r"\d{1,8}", "bigint")
    decimal_sql = _parse_number_sql(cell)
    return F.expr(
        f"coalesce({integer_sql}, if({decimal_sql} % 1 = 0, bigint({decimal_sql}), NULL))"
    )


def read_id(cell: str) -> Column:
    """Parse an ID that contains only ASCII digits and fits in a bigint."""
    return F.expr(_checked_cast_sql(cell, r"\d++", "bigint"))


def parse_integer(cell: str) -> Column:
    """Parse a bigint, allowing a sign, surrounding whitespace and a spreadsheet's `.0` suffix."""
    digits = F.regexp_extract(F.expr(cell), r"\A\s*+([+-]?\d++)(?:\.0*+)?\s*+\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def is_positive(number: str) -> Column:
    """Return true where the column is greater than zero and false otherwise, never null."""
    return F.expr(f"({number} > 0) IS TRUE")


def _parse_number_sql(cell: str) -> str:
    zero_sql = f"if({_full_match_sql(cell, _ZERO_OR_UNDERFLOW_PATTERN)}, cast(0 AS {AMOUNT_TYPE}), NULL)"
    return (
        f"coalesce({_checked_cast_sql(cell, _NUMBER_PATTERN, AMOUNT_TYPE)}, {zero_sql})"
    )


def _checked_cast_sql(cell: str, pattern: str, data_type: str) -> str:
    return (
        f"if({_full_match_sql(cell, pattern)}, try_cast({cell} AS {data_type}), NULL)"
    )


def _full_match_sql(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A{pattern}\z'"
