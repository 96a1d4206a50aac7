"""Infer validation rules that most raw rows satisfy, as suggestions for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.functions import cells, text
from tillroll.operators.frames import union_all, with_columns_evaluated_once
from tillroll.operators.profiling import value_counts
from tillroll.schemas import ID_COLUMNS, RawInputs
from tillroll.scratch import materialize

_COLUMN_KEY = ("table_name", "column_name")

# Format description -> accepted value kinds. Stricter formats come first.
_FORMATS = {
    "an email address": ("email",),
    "a date": ("date",),
    "a date with an optional time": ("date", "date_and_time"),
    "a whole number": ("integer",),
    "a number": ("integer", "fraction"),
}

# A looser format is chosen only if its match rate exceeds a stricter one's by more than this.
_FORMAT_MARGIN = 0.005

# Fraction of a column's values allowed beyond each end of a suggested range.
_RANGE_TAIL_FRACTION = 0.01


def suggest_rules(raw: RawInputs, min_support: float = 0.9) -> DataFrame:
    """Suggest completeness, format, range and key rules met by at least `min_support` of the rows.

    The raw inputs are scanned once to compute value counts. Foreign keys are inferred from those
    counts, which are then aggregated into a small per-column histogram for all other rules.
    """
    counts = materialize(value_counts(raw))
    histogram = materialize(_build_histogram(counts))
    stats = _column_statistics(histogram)
    candidate_keys = stats.filter(
        F.col("distinct_values") >= F.col("filled") * min_support
    )
    rules = union_all(
        [
            _column_rules(stats),
            _range_rules(histogram),
            _foreign_key_rules(counts, candidate_keys),
        ]
    )
    return (
        rules.withColumn("rule", F.concat("column_name", F.lit(" "), "rule"))
        .withColumn("support", 1 - F.try_divide("violations", "checked_rows"))
        .filter(F.col("support") >= min_support)
    )


def render_rules_markdown(suggestions: Sequence[Row]) -> str:
    """Render the output of `suggest_rules` as a Markdown document."""
    lines = [
        "# Suggested validation rules",
        "",
        "| Table | Kind | Rule | Rows checked | Violations | Support |",
        "| --- | --- | --- | ---: | ---: | ---: |",
    ]
    lines += [
        f"| {row.table_name} | {row.rule_type} | {row.rule} | {row.checked_rows:,} "
        f"| {row.violations:,} | {row.support:.2%} |"
        for row in sorted(suggestions)
    ]
    return "\n".join(lines) + "\n"


def _build_histogram(counts: DataFrame) -> DataFrame:
    """Count each column's values by inferred kind and bucket.

    Dates are bucketed by year, numbers by powers of ten, and string lengths by powers of two.
    """
    value = F.col("value")
    number = F.col("number")
    day = F.col("day")
    kind = (
        F.when(value.isNull(), None)
        .when(cells.parse_integer("value").isNotNull(), "integer")
        .when(number.isNotNull(), "fraction")
        .when(
            day.isNotNull(),
            F.when(value.contains(":"), "date_and_time").otherwise("date"),
        )
        .when(text.is_valid_email("value"), "email")
        .otherwise("text")
    )
    magnitude = F.zeroifnull(F.log10(F.abs(number)))
    powers = [
        F.signum(number) * F.pow(10, round_fn(magnitude))
        for round_fn in (F.floor, F.ceil)
    ]
    bounds = (
        F.when(value.isNull() | F.col("column_name").isin(*ID_COLUMNS), None)
        .when(day.isNotNull(), _bounds_struct("year", F.year(day), F.year(day)))
        .when(
            number.isNotNull(),
            _bounds_struct("value", F.least(*powers), F.greatest(*powers)),
        )
        .otherwise(
            _bounds_struct(
                "length", F.lit(1), F.pow(2, F.ceil(F.log2(F.length(value))))
            )
        )
    )
    parsed = {
        "number": cells.read_number("value"),
        "day": cells.read_date_dropping_time("value"),
    }
    return (
        with_columns_evaluated_once(counts, parsed)
        .select(*_COLUMN_KEY, "cells", kind.alias("kind"), bounds.alias("bounds"))
        .groupBy(*_COLUMN_KEY, "kind", "bounds.unit", "bounds.low", "bounds.high")
        .agg(F.sum("cells").alias("cells"), F.count("kind").alias("distinct_values"))
    )


def _bounds_struct(unit: str, low: Column, high: Column) -> Column:
    return F.struct(F.lit(unit), low, high).cast(
        "struct<unit:string, low:decimal(12,2), high:decimal(12,2)>"
    )


def _column_statistics(histogram: DataFrame) -> DataFrame:
    """Return each column's counts and strictest format within `_FORMAT_MARGIN` of the best fit."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cells")).otherwise(0))

    non_null_count = count_where(F.col("kind").isNotNull())
    matches = {
        name: count_where(F.col("kind").isin(*kinds))
        for name, kinds in _FORMATS.items()
    }
    min_matches = F.greatest(*matches.values()) - non_null_count * _FORMAT_MARGIN
    formats = [
        F.when(
            count >= min_matches,
            F.struct(F.lit(name).alias("name"), count.alias("matches")),
        )
        for name, count in matches.items()
    ]
    return histogram.groupBy(*_COLUMN_KEY).agg(
        F.sum("cells").alias("row_count"),
        non_null_count.alias("filled"),
        F.sum("distinct_values").alias("distinct_values"),
        F.coalesce(*formats).alias("format"),
    )


def _column_rules(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(
        *_COLUMN_KEY,
        """stack(3, 'completeness', 'is not missing', row_count, row_count - filled,
                    'unique_key', 'is unique', filled, filled - distinct_values,
                    'format', 'is ' || format.name, filled, filled - format.matches)
           AS (rule_type, rule, checked_rows, violations)""",
    )


def _range_rules(histogram: DataFrame) -> DataFrame:
    """Suggest a range for each column in its majority unit: year, numeric value or length."""
    by_column = Window.partitionBy(*_COLUMN_KEY)
    by_unit = Window.partitionBy(*_COLUMN_KEY, "unit")
    count = F.col("cells")
    unit_total = F.col("measured")
    tail_count = unit_total * _RANGE_TAIL_FRACTION
    is_inlier = (F.col("up_to") > tail_count) & (
        F.col("up_to") - count < unit_total - tail_count
    )
    bound_template = "replace(string({}), '.00', '')"
    return (
        histogram.filter("unit IS NOT NULL")
        .withColumn("measured", F.sum(count).over(by_unit))
        .withColumn("is_main_unit", unit_total * 2 > F.sum(count).over(by_column))
        .withColumn("up_to", F.sum(count).over(by_unit.orderBy("low", "high")))
        .withColumn("least", F.min(F.when(is_inlier, F.col("low"))).over(by_unit))
        .withColumn("most", F.max(F.when(is_inlier, F.col("high"))).over(by_unit))
        .filter("is_main_unit")
        .groupBy(
            *_COLUMN_KEY,
            F.lit("range").alias("rule_type"),
            F.format_string(
                "has a %s from %s to %s",
                "unit",
                F.expr(bound_template.format("least")),
                F.expr(bound_template.format("most")),
            ).alias("rule"),
        )
        .agg(
            F.sum(count).alias("checked_rows"),
            F.expr("sum(if(low < least OR high > most, cells, 0)) AS violations"),
        )
    )


def _foreign_key_rules(counts: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Suggest foreign keys for columns named like another table's key, counting unmatched rows."""
    non_null_counts = counts.filter("value IS NOT NULL")
    # Safe to broadcast: `candidate_keys` has at most one row per input column.
    parents = F.broadcast(
        candidate_keys.selectExpr("table_name AS parent", "column_name")
    )
    joined = non_null_counts.join(parents, "column_name")
    join_keys = ["parent", "column_name", "value"]
    parent_values = joined.filter("table_name = parent").selectExpr(
        *join_keys, "true AS listed"
    )
    return (
        joined.filter("table_name <> parent")
        .join(parent_values, join_keys, "left")
        .groupBy(
            *_COLUMN_KEY,
            F.lit("foreign_key").alias("rule_type"),
            F.format_string("occurs in %s.%s", "parent", "column_name").alias("rule"),
        )
        .agg(
            F.sum("cells").alias("checked_rows"),
            F.expr("sum(if(listed, 0, cells)) AS violations"),
        )
    )
