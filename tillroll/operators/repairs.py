"""Repair suggestions for recovering revenue dropped during cleaning. No repair is auto-applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cells, money

# Spelled-out quantities, ordered so that each word's 1-based position is its value.
NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)

# Defect name -> (regex matching the entire value, replacement that fixes it).
DATE_REWRITES = {
    "outer_blanks": (r"\s*(\d{4}-\d\d?-\d\d?)\s*", "$1"),
    "time_of_day": (r"(\d{4}-\d\d?-\d\d?)[ T]\d\d:\d\d(?::\d\d)?", "$1"),
    "no_separators": (r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    "month_first": (r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"),
    "day_first": (r"(\d\d?)[/.](\d\d?)[/.](\d{4})", "$3-$2-$1"),
}
AMOUNT_REWRITES = {
    "currency_sign": (r"\p{Sc} ?(\d+(?:\.\d+)?)", "$1"),
    "decimal_comma": (r"(\d+),(\d\d?)", "$1.$2"),
}


def cell_repair_suggestions(raw_transactions: DataFrame) -> DataFrame:
    """Suggest fixes for unparseable dates, quantities and amounts that match a known defect."""
    word_position = F.array_position(
        F.lit(list(NUMBER_WORDS)), F.lower(F.trim("quantity"))
    )
    amount_repairs = [
        _repair_struct(
            defect, cells.read_number(_regex_rewrite_sql("amount", *rewrite))
        )
        for defect, rewrite in AMOUNT_REWRITES.items()
    ]
    has_invalid_date = cells.read_date("transaction_date").isNull()
    repairs = {
        "transaction_date": F.when(has_invalid_date, _suggest_date_repair()),
        "quantity": _repair_struct("number_word", F.nullif(word_position, F.lit(0))),
        "amount": F.coalesce(*amount_repairs),
    }
    findings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("value"),
            fix.alias("repair"),
        )
        for name, fix in repairs.items()
    ]
    has_invalid_number = (
        cells.read_quantity("quantity").isNull() | cells.read_number("amount").isNull()
    )
    return (
        raw_transactions.filter(has_invalid_date | has_invalid_number)
        .select("line_no", F.inline(F.array(*findings)))
        .filter("repair IS NOT NULL")
        .select("line_no", "column_name", "value", "repair.*")
    )


def missing_parents(orphans: DataFrame) -> DataFrame:
    """Rank the missing customer and product ids in `orphan_transactions` by blocked revenue.

    `sole_cause_revenue` is the revenue that would be loaded by fixing that parent record alone.
    """
    parent_refs = orphans.selectExpr(
        "transaction_date",
        "amount",
        """stack(2, 'customers', customer_id, customer_status, product_status,
                    'products', product_id, product_status, customer_status)
           AS (table_name, record_id, status, other_status)""",
    )
    return (
        parent_refs.filter("status IN ('removed', 'unknown')")
        .groupBy("table_name", "record_id", "status")
        .agg(
            F.count("*").alias("transaction_count"),
            money.total("amount").alias("held_up_revenue"),
            money.total(F.expr("if(other_status = 'ok', amount, 0)")).alias(
                "sole_cause_revenue"
            ),
            F.max("transaction_date").alias("last_transaction_date"),
        )
        .orderBy(F.desc("held_up_revenue"), "table_name", "record_id")
    )


def _suggest_date_repair() -> Column:
    """Suggest a date fix. If ambiguous, like `03/04/2024`, use the date nearest `received_at`."""
    candidates = []
    for rank, (defect, rewrite) in enumerate(DATE_REWRITES.items()):
        parsed_date = cells.read_date(_regex_rewrite_sql("transaction_date", *rewrite))
        days_apart = F.abs(F.datediff(parsed_date, F.col("received_at").cast("date")))
        candidate = F.struct(
            days_apart, F.lit(rank), _repair_struct(defect, parsed_date)
        )
        candidates.append(F.when(parsed_date.isNotNull(), candidate))
    return F.least(*candidates)["repair"]


def _regex_rewrite_sql(column: str, pattern: str, replacement: str) -> str:
    regex = rf"r'\A{pattern}\z'"
    return f"if({column} RLIKE {regex}, regexp_replace({column}, {regex}, '{replacement}'), NULL)"


def _repair_struct(defect: str, parsed: Column) -> Column:
    repair = F.struct(
        F.lit(defect).alias("defect"), parsed.cast("string").alias("suggestion")
    )
    return F.when(parsed.isNotNull(), repair).alias("repair")
