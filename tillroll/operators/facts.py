"""The denormalized fact table used by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.months import month_label
from tillroll.operators.frames import lookup_join


def product_dimension(products: DataFrame) -> DataFrame:
    """Deduplicate products by id, keeping the first row ordered by category, price and name."""
    return (
        products.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            # Use three aggregates rather than one struct so that unused columns can be pruned.
            F.expr("min(category) AS category"),
            F.expr("min_by(price, (category, price)) AS price"),
            F.expr(
                "min_by(product_name, (category, price, product_name)) AS product_name"
            ),
        )
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer id, with its earliest registration date."""
    return (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("registration_date").alias("registration_date"))
    )


def transaction_facts(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per transaction, enriched with month, product details and registration date.

    The inner joins drop orphans, so clean transactions need no prior referential integrity check.
    """
    # Join products last to keep their long string columns out of the customer shuffle.
    with_customers = lookup_join(
        transactions, customer_dimension(customers), ["customer_id"]
    )
    return lookup_join(
        with_customers, product_dimension(products), ["product_id"]
    ).select(
        *transactions.columns,
        month_label("transaction_date").alias("month"),
        "category",
        "price",
        "product_name",
        "registration_date",
    )


def customer_visits(transactions: DataFrame) -> DataFrame:
    """Aggregate the total `amount` and count of `purchases` per customer and `transaction_date`."""
    return transactions.groupBy("customer_id", "transaction_date").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("purchases")
    )


def expected_amount() -> Column:
    """Return a transaction's expected amount: quantity times list price."""
    return (F.col("quantity") * F.col("price")).cast(money.TOTAL_TYPE)


def has_plausible_amount() -> Column:
    """Check that the amount is 0.5x to 2x the expected amount; outliers are data entry errors."""
    amount = F.col("amount")
    expected = expected_amount()
    return (amount * 2 >= expected) & (amount <= expected * 2)
