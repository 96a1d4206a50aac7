"""A load that enforces key constraints and stores the violating rows separately.

Rules apply in order, each to the rows not yet rejected, and the first rule that a row violates is
its reject reason: `null_id`, `repeated_id` and `repeated_email` for parent tables, and `null_id`,
`parent_rejected` and `repeated_id` for transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join, union_all
from tillroll.operators.validation import ValidationError, constraint_audit
from tillroll.plans.batch_load import stage_revenue
from tillroll.plans.loaded import get_loaded_tables
from tillroll.schemas import INPUT_COLUMNS
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.warehouse import Warehouse

# Columns that identify the rejected row when several rows share an id.
_DETAIL_COLUMNS = {"customers": ["email"], "products": [], "transactions": ["line_no"]}


def load_with_key_constraints(
    customers: DataFrame, products: DataFrame, transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Publish cleaned parent tables, valid transactions, revenue and `rejected_<table>` per input.

    Returns the `table_name`, `record_id`, `email`, `line_no` and `reason` of every rejected row.
    Raises `ValidationError`, without publishing, if the accepted rows still violate a constraint.
    """
    warehouse = Warehouse(customers.sparkSession, output_dir)
    rejected_dfs = []

    def stage_table(table: str, flagged: DataFrame) -> DataFrame:
        rejected = flagged.filter("reason IS NOT NULL").drop("_row")
        id_exprs = f"'{table}' AS table_name", f"{INPUT_COLUMNS[table][0]} AS record_id"
        staged_rejects = warehouse.replace(f"rejected_{table}", rejected)
        rejected_dfs.append(
            staged_rejects.selectExpr(*id_exprs, *_DETAIL_COLUMNS[table], "reason")
        )
        return warehouse.replace(
            table, flagged.filter("reason IS NULL").drop("_row", "reason")
        )

    with scratch_scope(warehouse.spark):
        valid_customers = stage_table("customers", _flag_invalid_customers(customers))
        stage_table("products", _flag_invalid_products(products))
        stage_table(
            "transactions", _flag_invalid_transactions(transactions, valid_customers)
        )
    stage_revenue(warehouse, full_refresh=True)
    if (
        failures := constraint_audit(get_loaded_tables(warehouse))
        .filter("violations > 0")
        .collect()
    ):
        table, rule, column, violations = min(failures)
        raise ValidationError(f"{table}_{column}_{rule}", violations)
    warehouse.publish()
    return union_all(rejected_dfs).select(
        "table_name", "record_id", "email", "line_no", "reason"
    )


def _flag_invalid_ids(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    # Materialized row ids break ties between identical rows, so exactly one is kept.
    numbered = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    return _flag_duplicates(
        _flag_null_keys(numbered, key), key, order_by, "repeated_id"
    )


def _flag_invalid_customers(customers: DataFrame) -> DataFrame:
    order_by = ["registration_date", "email", "first_name", "last_name"]
    flagged = _flag_invalid_ids(customers, "customer_id", order_by)
    return _flag_duplicates(
        flagged, "email", ["registration_date", "customer_id"], "repeated_email"
    )


def _flag_invalid_products(products: DataFrame) -> DataFrame:
    return _flag_invalid_ids(
        products, "product_id", ["category", "price", "product_name"]
    )


def _flag_invalid_transactions(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    customer_ids = customers.selectExpr("customer_id", "true AS _known")
    df = _flag_null_keys(
        lookup_join(transactions, customer_ids, ["customer_id"], "left"),
        "transaction_id",
    )
    df = _with_reject_reason(df, F.isnull("_known"), "parent_rejected").drop("_known")
    numbered = materialize(df).withColumn("_row", F.col("line_no"))
    return _flag_duplicates(numbered, "transaction_id", [], "repeated_id")


def _flag_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("reason", F.when(F.isnull(key), "null_id"))


def _flag_duplicates(
    df: DataFrame, key: str, order_by: Sequence[str], reason: str
) -> DataFrame:
    """Flag all but the first valid row per `key`, ordered by `order_by` and then `_row`."""
    duplicate_keys = (
        df.filter("reason IS NULL")
        .groupBy(key)
        .agg(
            F.min(F.struct(*order_by, "_row"))["_row"].alias("_first"),
            F.count("*").alias("_rows"),
        )
        .filter("_rows > 1")
    )
    flagged = _with_reject_reason(
        lookup_join(df, duplicate_keys, [key], "left"), F.expr("_row <> _first"), reason
    )
    return materialize(flagged.drop("_first", "_rows"))


def _with_reject_reason(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))
