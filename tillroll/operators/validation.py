"""Data quality checks on loaded tables: blocking validation and report-only audits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cells
from tillroll.operators.frames import cross_join_single_rows, union_all
from tillroll.operators.revenue import REVENUE_COLUMNS
from tillroll.schemas import INPUT_COLUMNS, LoadedTables, RawInputs


class ValidationError(RuntimeError):
    """Raised when the loaded tables fail a data quality check."""

    def __init__(self, check_name: str, violations: int) -> None:
        super().__init__(f"Check {check_name} failed with {violations} violation(s)")
        self.check_name = check_name
        self.violations = violations


class Constraints(NamedTuple):
    """A table's declared constraints. `parents` holds (foreign key, referenced table) pairs."""

    not_null: tuple[str, ...]
    unique: tuple[str, ...]
    positive: tuple[str, ...] = ()
    parents: tuple[tuple[str, str], ...] = ()


CONSTRAINTS = {
    "customers": Constraints(
        INPUT_COLUMNS["customers"], unique=("customer_id", "email")
    ),
    "products": Constraints(
        INPUT_COLUMNS["products"], unique=("product_id",), positive=("price",)
    ),
    "transactions": Constraints(
        INPUT_COLUMNS["transactions"],
        unique=("transaction_id",),
        positive=("quantity", "amount"),
        parents=(("customer_id", "customers"), ("product_id", "products")),
    ),
    "customer_revenue": Constraints(
        REVENUE_COLUMNS,
        unique=("customer_id",),
        parents=(("customer_id", "customers"),),
    ),
}


def output_checks(tables: LoadedTables) -> DataFrame:
    """Run the six post-load checks: no table is empty, emails have an `@`, amounts are positive.

    Null emails and amounts pass. `first_failure` marks the first check that fails.
    """
    empty_checks = {name: (F.count("*") == 0).cast("bigint") for name in tables._fields}
    content_checks = {
        "customers": {"email_without_at": F.count_if(~F.col("email").contains("@"))},
        "transactions": {"amount_not_positive": F.count_if(F.col("amount") <= 0)},
    }
    violations = cross_join_single_rows(
        df.agg(
            empty_checks[table].alias(f"{table}_empty"),
            *(
                count.alias(name)
                for name, count in content_checks.get(table, {}).items()
            ),
        )
        for table, df in tables._asdict().items()
    )
    check_names = [f"{table}_empty" for table in empty_checks]
    check_names += [name for checks in content_checks.values() for name in checks]
    first_failed = F.coalesce(*(F.when(F.col(name) > 0, name) for name in check_names))
    return (
        violations.withColumn("first_failed", first_failed)
        .unpivot("first_failed", check_names, "check_name", "violations")
        .selectExpr(
            "check_name",
            "violations",
            "violations = 0 AS passed",
            "check_name <=> first_failed AS first_failure",
        )
    )


def validate_tables(tables: LoadedTables) -> None:
    """Raise `ValidationError` for the first failing check in `output_checks`, if any."""
    failure = output_checks(tables).filter("first_failure").first()
    if failure:
        raise ValidationError(failure["check_name"], failure["violations"])


def checks_by_stage(
    raw: RawInputs, stored_revenue: DataFrame, loaded: LoadedTables
) -> DataFrame:
    """Run `output_checks` on the raw and loaded tables to show which violations cleaning fixed."""
    uncleaned = LoadedTables(
        raw.customers.withColumn("email", cells.null_if_missing("email")),
        raw.products,
        raw.transactions.withColumn("amount", cells.read_number("amount")),
        stored_revenue,
    )
    return union_all(
        output_checks(tables).select(F.lit(stage).alias("stage"), "*")
        for stage, tables in (("raw", uncleaned), ("loaded", loaded))
    )


def constraint_audit(tables: LoadedTables) -> DataFrame:
    """Count violations of each constraint in `CONSTRAINTS`, including zero counts."""
    audits = []
    for table, constraints in CONSTRAINTS.items():
        df = getattr(tables, table)
        row_rules = [
            _finding_struct(table, "not_null", name, F.count_if(F.col(name).isNull()))
            for name in constraints.not_null
        ] + [
            _finding_struct(table, "positive", name, F.count_if(F.col(name) <= 0))
            for name in constraints.positive
        ]
        # Aggregate separately to avoid shuffling the row-level counters with every distinct key.
        key_rules = [
            _finding_struct(
                table, "unique", name, F.count(name) - F.count_distinct(name)
            )
            for name in constraints.unique
        ]
        audits += [
            df.agg(F.array(*rules).alias("findings"))
            for rules in (row_rules, key_rules)
        ]
        audits += [
            _audit_foreign_key(table, df, name, getattr(tables, parent))
            for name, parent in constraints.parents
        ]
    return union_all(audits).select(F.inline("findings"))


def key_conflicts(tables: LoadedTables) -> DataFrame:
    """Find duplicate ids in each base table. `versions` is 1 when the rows are exact duplicates."""
    conflicts = []
    for table, columns in INPUT_COLUMNS.items():
        id_column = F.col(columns[0])
        versions = (
            getattr(tables, table)
            .filter(id_column.isNotNull())
            .groupBy(*columns)
            .count()
        )
        conflicts.append(
            versions.groupBy(
                F.lit(table).alias("table_name"), id_column.alias("record_id")
            )
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
            .filter("row_count > 1")
        )
    return union_all(conflicts)


def _audit_foreign_key(
    table: str, df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    rows_per_id = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    orphan_keys = rows_per_id.join(parent_df.select(key).distinct(), key, "left_anti")
    finding = _finding_struct(table, "foreign_key", key, F.zeroifnull(F.sum("count")))
    return orphan_keys.agg(F.array(finding).alias("findings"))


def _finding_struct(
    table: str, rule: str, column_name: str, violations: Column
) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column_name).alias("column_name"),
        violations.alias("violations"),
    )
