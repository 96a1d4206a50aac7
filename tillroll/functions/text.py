"""Validate and normalize emails, and standardize categories. `str` arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing

# Matches a valid email. One trailing line feed is allowed because some POS terminals append it.
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"

UNKNOWN_CATEGORY = "Unknown"

# Lowercase spellings that title-casing alone would not convert to the canonical name.
CATEGORY_ALIASES = {"office_supplies": "Office Supplies"}

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def is_valid_email(email: str) -> Column:
    """Return true for a well-formed email address and false otherwise, never null."""
    return F.coalesce(F.col(email).rlike(EMAIL_PATTERN), F.lit(False))


def normalize_email(email: str) -> Column:
    """Normalize a valid email for comparison: lowercase it and strip any trailing line feed."""
    return F.lower(F.rtrim(email, F.lit("\n")))


def strip_whitespace(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. `trim` would leave tabs and non-breaking spaces."""
    whitespace = r"\p{IsWhite_Space}"
    return F.regexp_replace(
        text, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
    )


def capitalize_letter_runs(text: Column) -> Column:
    """Title-case text, splitting on any uncased character (`3d-printers` gives `3D-Printers`)."""
    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]++|[^{_CASED}]++"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def standard_category(cell: str) -> Column:
    """Return the canonical name of a raw category. Whitespace-only values give an empty string."""
    stripped = strip_whitespace(null_if_missing(cell))
    aliases = [
        F.when(F.lower(stripped) == spelling, category)
        for spelling, category in CATEGORY_ALIASES.items()
    ]
    return F.coalesce(
        *aliases, capitalize_letter_runs(stripped), F.lit(UNKNOWN_CATEGORY)
    )
