"""Referential integrity between transactions and their parent tables, customers and products.

Null ids never match, and duplicate parent ids never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join, drop_nulls


def filter_with_parent(
    df: DataFrame, parents: DataFrame, id_column: str, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep rows that match a row in `parents` on `id_column` and `scope_keys`."""
    join_keys = [*scope_keys, id_column]
    return lookup_join(
        drop_nulls(df, join_keys),
        parents.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )


def filter_known_customers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose `customer_id` exists in `customers`.

    Like `filter_with_parent`, but for inputs with few rows per customer. Downstream steps can
    reuse the output partitioning.
    """
    return totals.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def find_orphans(df: DataFrame, parents: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose `id_column` is null or has no match in `parents`."""
    return lookup_join(
        df, parents.select(id_column).distinct(), [id_column], "left_anti"
    )


def filter_valid_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Keep transactions that have both a matching customer and a matching product."""
    with_customer = filter_with_parent(
        transactions, customers, "customer_id", scope_keys
    )
    return filter_with_parent(with_customer, products, "product_id", scope_keys)


def with_parent_flags(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the non-null flags `has_customer` and `has_product`."""
    flagged = transactions
    for parents, id_column, flag_column in (
        (customers, "customer_id", "has_customer"),
        (products, "product_id", "has_product"),
    ):
        parent_ids = (
            parents.select(id_column).distinct().withColumn(flag_column, F.lit(True))
        )
        flagged = lookup_join(flagged, parent_ids, [id_column], "left").fillna(
            {flag_column: False}
        )
    return flagged


def integrity_report(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with the orphaned, valid and total transaction counts.

    A transaction missing both parents is included in both orphan counts.
    """
    has_customer = F.col("has_customer")
    has_product = F.col("has_product")
    return with_parent_flags(transactions, customers, products).agg(
        F.count_if(~has_customer).alias("orphaned_customer_transactions"),
        F.count_if(~has_product).alias("orphaned_product_transactions"),
        F.count_if(has_customer & has_product).alias("valid_transactions"),
        F.count("*").alias("total_transactions"),
    )


def get_parent_statuses(
    raw_parents: DataFrame, clean_parents: DataFrame, id_column: str
) -> DataFrame:
    """Return each exported id with a `survived` flag, true if any of its rows passed cleaning."""
    return (
        raw_parents.select(id_column, F.lit(False).alias("survived"))
        .union(clean_parents.select(id_column, F.lit(True)))
        .groupBy(id_column)
        .agg(F.bool_or("survived").alias("survived"))
    )


def orphan_transactions(
    transactions: DataFrame, customer_statuses: DataFrame, product_statuses: DataFrame
) -> DataFrame:
    """Return orphaned transactions with their customer and product statuses.

    A status is `ok`, `null_id`, `removed` (cleaning dropped the parent) or `unknown` (it was never
    exported). Null ids must be fixed at the point of sale, the other two in the parent's export.
    """
    annotated = transactions
    for parent_statuses, id_column, status_column in (
        (customer_statuses, "customer_id", "customer_status"),
        (product_statuses, "product_id", "product_status"),
    ):
        status = (
            F.when(F.col(id_column).isNull(), "null_id")
            .when(F.col("survived"), "ok")
            .when(~F.col("survived"), "removed")
            .otherwise("unknown")
        )
        annotated = lookup_join(annotated, parent_statuses, [id_column], "left")
        annotated = annotated.withColumn(status_column, status).drop("survived")
    return annotated.filter("customer_status <> 'ok' OR product_status <> 'ok'")
