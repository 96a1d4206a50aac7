"""Product analytics: best sellers, performance, price elasticity and purchase flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.facts import (
    expected_amount,
    has_plausible_amount,
    product_dimension,
)
from tillroll.operators.graphs import page_rank
from tillroll.operators.ordering import with_running_columns
from tillroll.scratch import materialize


def top_products_per_category(
    facts: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue per category and month, breaking ties by lowest id.

    The group subtotal is ranked as row 1, so one pass gives both the top products and their
    revenue shares. Spark applies the limit in each task both before and after the shuffle. Names
    are joined from `products` for the top products only.
    """
    group_keys = ["category", "month"]
    sales = facts.groupingSets(
        [[*group_keys, "product_id"], group_keys], *group_keys, "product_id"
    ).agg(money.total("amount").alias("revenue"), F.sum("quantity").alias("units"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), F.asc_nulls_first("product_id")
    )
    revenue_share = F.col("revenue").cast("double") / F.first("revenue").over(
        rank_window
    )
    return (
        sales.withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= top_n + 1)
        .withColumns({"position": F.col("row_no") - 1, "revenue_share": revenue_share})
        .join(
            product_dimension(products).select("product_id", "product_name"),
            "product_id",
        )
        .select(
            *group_keys,
            "position",
            "product_id",
            "product_name",
            "revenue",
            "units",
            "revenue_share",
        )
    )


def product_performance(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute sales, buyers, repeat buyers and realised unit price per product, even if unsold."""
    sales = (
        transactions.groupBy("product_id", "customer_id")
        .agg(
            F.sum("amount").alias("spent"),
            F.sum("quantity").alias("units"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("spent").alias("spent"),
            F.sum("units").alias("units"),
            F.count("*").alias("buyers"),
            F.expr("count_if(first_day < last_day) AS repeat_buyers"),
            F.max("last_day").alias("last_sale_date"),
        )
    )
    return (
        product_dimension(products)
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            "price",
            money.cast_to_total(F.col("spent")).alias("revenue"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("units", "buyers", "repeat_buyers")
            ),
            money.mean_half_up(F.col("spent"), F.col("units")).alias("realised_price"),
            "last_sale_date",
        )
    )


def price_elasticity(facts: DataFrame) -> DataFrame:
    """Fit a per-category OLS regression of log quantity on the log paid-to-list price ratio."""
    # Whole cents are exact as doubles, so equal ratios give exactly equal quotients.
    price_ratio = money.to_cents(F.col("amount")) / money.to_cents(expected_amount())
    prices_vary = F.min("x") < F.max("x")
    return (
        facts.filter(has_plausible_amount())
        .select("category", F.ln(price_ratio).alias("x"), F.ln("quantity").alias("y"))
        .groupBy("category")
        .agg(
            F.count("*").alias("observations"),
            F.when(prices_vary, F.regr_slope("y", "x")).alias("elasticity"),
            F.when(prices_vary, F.regr_intercept("y", "x")).alias("intercept"),
        )
    )


def product_flow_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank over transitions between each customer's consecutive purchases."""
    sequences = with_running_columns(
        transactions.select("customer_id", "transaction_date", "line_no", "product_id"),
        group_by=["customer_id"],
        order_by=["transaction_date", "line_no"],
        previous={"source": F.col("product_id")},
    )
    transitions = materialize(
        sequences.groupBy("source", F.col("product_id").alias("target")).agg(
            F.count("*").alias("weight")
        )
    )
    is_link = F.col("source") != F.col("target")
    products = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(is_link, F.col("weight")).otherwise(0)).alias("incoming_weight")
    )
    scores = page_rank(
        products.select("node"), transitions.filter(is_link), iterations, damping
    )
    return products.join(scores, "node").withColumnRenamed("node", "product_id")
