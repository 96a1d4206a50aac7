"""Standard revenue reports over cleaned customers, cleaned products and valid transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.money import DEFAULT_THRESHOLDS, SegmentThresholds
from tillroll.functions.months import month_label
from tillroll.operators.frames import lookup_join
from tillroll.operators.ordering import with_row_number

REVENUE_COLUMNS = ("customer_id", "total_amount", "transaction_count")


def customer_revenue(transactions: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate revenue and transaction count per customer. `amount` is already the line total."""
    return transactions.groupBy(*scope, "customer_id").agg(
        money.total("amount").alias("total_amount"),
        F.count("*").alias("transaction_count"),
    )


def customer_profile(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return every customer row with the purchase metrics for its `customer_id`.

    For customers without transactions, metrics default to zero and dates to the registration date.
    """
    metrics = transactions.groupBy("customer_id").agg(
        F.sum("amount").alias("spent"),
        F.count("*").alias("purchases"),
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
    )
    spent = money.cast_to_total(F.col("spent"))
    return lookup_join(customers, metrics, ["customer_id"], "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        spent.alias("total_amount"),
        F.zeroifnull("purchases").alias("transaction_count"),
        money.mean_half_up(spent, F.expr("coalesce(purchases, 1)")).alias(
            "avg_transaction_amount"
        ),
        F.coalesce("first_day", "registration_date").alias("first_transaction_date"),
        F.coalesce("last_day", "registration_date").alias("last_transaction_date"),
    )


def customer_segments(
    profiles: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign value segments to paying customers from `customer_profile`, highest revenue first."""
    return (
        profiles.filter("total_amount > 0")
        .select(
            "customer_id",
            F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
            "email",
            "total_amount",
            "transaction_count",
            "avg_transaction_amount",
            money.value_segment(F.col("total_amount"), thresholds).alias(
                "customer_segment"
            ),
        )
        .orderBy(F.desc("total_amount"), "customer_id", "email")
    )


def category_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue by category, highest first. A duplicate product counts once per listing."""
    # Weight by listing count so that duplicate product rows do not fan out the join.
    listings = products.groupBy("product_id", "category").agg(
        F.count("*").alias("listings")
    )
    return (
        lookup_join(transactions, listings, ["product_id"])
        .groupBy("category")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            money.total(F.col("amount") * F.col("listings")).alias("category_revenue"),
            F.sum("listings").alias("total_transactions"),
        )
        .select("*", _average_amount("category_revenue", "total_transactions"))
        .orderBy(F.desc("category_revenue"), "category")
    )


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Aggregate revenue by calendar month, oldest first, omitting months without transactions."""
    return (
        transactions.groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            money.total("amount").alias("monthly_revenue"),
            F.count("*").alias("transaction_count"),
        )
        .withColumn("month", month_label("month"))
        .select("*", _average_amount("monthly_revenue", "transaction_count"))
        .orderBy("month")
    )


def inactive_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return customer rows with no transactions, most recently registered first."""
    active_ids = transactions.select("customer_id").distinct()
    return lookup_join(customers, active_ids, ["customer_id"], "left_anti").orderBy(
        F.desc("registration_date"), F.asc_nulls_last("customer_id"), "email"
    )


def recent_transactions(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich transactions with names from every matching customer and product row, newest first."""
    return (
        transactions.join(
            customers.select("customer_id", "first_name", "last_name"), "customer_id"
        )
        .join(products.select("product_id", "product_name"), "product_id")
        .select(*transactions.columns, "first_name", "last_name", "product_name")
        .orderBy(F.desc("transaction_date"), "line_no")
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Count the product rows in each category."""
    return products.groupBy("category").agg(F.count("*").alias("product_count"))


def revenue_ranking(revenue: DataFrame) -> DataFrame:
    """Rank all rows by descending revenue, breaking ties by ascending `customer_id`."""
    ranked = with_row_number(
        revenue, [-F.col("total_amount"), "customer_id"], "position"
    )
    return ranked.orderBy("position")


def upsert_revenue(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming revenue by `customer_id`, recording the `action` taken on each row.

    Incoming values overwrite existing ones rather than adding to them, so the upsert is idempotent.
    Customers absent from `incoming` keep their existing values.
    """
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = _join_old_and_new(existing, incoming).withColumn(
        "merged", F.coalesce("new", "old")
    )
    return merged.select("customer_id", "merged.*", action.alias("action"))


def revenue_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Diff existing and incoming customer revenue, labelling rows `new`, `changed` or `stale`."""
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "new").when(new.isNull(), "stale").otherwise("changed")
    )
    difference = money.cast_to_total(new["total_amount"]) - money.cast_to_total(
        old["total_amount"]
    )
    return (
        _join_old_and_new(existing, incoming)
        .filter(~old.eqNullSafe(new))
        .select(
            "customer_id",
            change.alias("change"),
            old["total_amount"].alias("old_total"),
            old["transaction_count"].alias("old_count"),
            new["total_amount"].alias("new_total"),
            new["transaction_count"].alias("new_count"),
            money.cast_to_total(difference).alias("difference"),
        )
    )


def _average_amount(total_col: str, count_col: str) -> Column:
    return money.mean_half_up(F.col(total_col), F.col(count_col)).alias(
        "avg_transaction_amount"
    )


def _join_old_and_new(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    metrics = F.struct(
        F.col("total_amount").cast(money.TOTAL_TYPE).alias("total_amount"),
        "transaction_count",
    )
    return existing.select("customer_id", metrics.alias("old")).join(
        incoming.select("customer_id", metrics.alias("new")), "customer_id", "full"
    )
