"""Product recommendations based on popularity among customers with similar preferences.

Each customer's preference group is the category they have bought the most products from. Products
are ranked by buyer count within each group, and customers are recommended the top products they
have not yet purchased. When a group's ranking runs out, the overall ranking is used as a fallback.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join, union_all, drop_nulls
from tillroll.operators.ordering import with_running_columns
from tillroll.operators.tiles import repartition_by_keys
from tillroll.scratch import materialize

# Rankings are joined in pages of this many products.
_PAGE_SIZE = 8
# Maximum number of pages that a task expands for one customer at a time.
_PAGES_PER_BLOCK = 16


def product_recommendations(
    facts: DataFrame, as_of: date, count: int = 10
) -> DataFrame:
    """Recommend the top `count` unpurchased products to each customer who bought before `as_of`."""
    purchases = materialize(
        facts.filter(F.col("transaction_date") < as_of)
        .select("customer_id", "product_id", "category")
        .distinct()
    )
    customers = materialize(_assign_preference_groups(purchases))
    rankings = materialize(_rank_products(purchases, customers))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("in_group"), "overall"
    )
    key_cols = ["customer_id", "product_id"]
    # Union in purchased products with a null rank, so the same aggregation can also exclude them.
    exclusions = drop_nulls(purchases, key_cols).select(key_cols)
    pairs = union_all([_generate_candidates(customers, rankings, count), exclusions])
    # These rows are highly compressible, so shuffle size is a poor estimate of their memory use.
    estimated_rows = 2 * purchases.count() + (count + _PAGE_SIZE) * customers.count()
    return (
        repartition_by_keys(pairs, key_cols, estimated_rows)
        .groupBy(key_cols)
        .agg(
            F.expr("min(rank) FILTER (WHERE taste IS NOT NULL) AS in_group"),
            F.expr("min(rank) FILTER (WHERE taste IS NULL) AS overall"),
            F.expr("bool_and(rank IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= count)
    )


def _assign_preference_groups(purchases: DataFrame) -> DataFrame:
    """Return each customer's top category (`taste`) and purchased product count (`owns`)."""
    return (
        purchases.groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.expr("min_by(category, (-count, category)) AS taste"),
            F.sum("count").alias("owns"),
        )
    )


def _rank_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank products by buyer count within each preference group and overall (null `taste`)."""
    buyer_counts = (
        lookup_join(purchases, customers, ["customer_id"])
        .groupingSets([["taste", "product_id"], ["product_id"]], "taste", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    return with_running_columns(
        buyer_counts,
        group_by=["taste"],
        order_by=[-F.col("buyers"), "product_id"],
        running={"rank": F.lit(1)},
    ).drop("buyers")


def _generate_candidates(
    customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Join each customer to enough top-ranked products to include `count` unpurchased ones.

    A customer with k purchased products needs only the top k + `count`. The candidate set is thus
    about the size of the purchases, and is complete even for accounts that bought nearly everything.
    """
    ranking_sizes = rankings.groupBy("taste").agg(F.count("*").alias("ranked"))
    fallback_customers = lookup_join(customers, ranking_sizes, ["taste"]).filter(
        F.col("owns") + count > F.col("ranked")
    )
    page_blocks = (
        union_all([customers, fallback_customers.select("customer_id", "owns")])
        .withColumn("last_page", F.expr(f"(owns + {count} - 1) DIV {_PAGE_SIZE}"))
        .withColumn(
            "opening", F.expr(f"explode(sequence(0L, last_page, {_PAGES_PER_BLOCK}L))")
        )
    )
    customer_pages = repartition_by_keys(
        page_blocks, ["customer_id", "opening"]
    ).selectExpr(
        "customer_id",
        "taste",
        f"explode(sequence(opening, least(opening + {_PAGES_PER_BLOCK - 1}, last_page))) AS page",
    )
    paged_rankings = rankings.withColumn("page", F.expr(f"(rank - 1) DIV {_PAGE_SIZE}"))
    return lookup_join(
        customer_pages, paged_rankings, ["taste", "page"], nulls_match=True
    )
