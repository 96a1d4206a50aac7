"""Market basket analysis. A basket is the set of products one customer buys on one day."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join
from tillroll.operators.tiles import tiled_skew_join
from tillroll.scratch import materialize

BASKET_KEY = ("customer_id", "transaction_date")
PAIR_KEY = ("product_a", "product_b")

PRODUCT_SET_SCHEMA = "product_ids string, set_size int, basket_count bigint"


class _FrequentProducts(NamedTuple):
    basket_count: int
    threshold: int
    items: DataFrame
    supports: DataFrame


def basket_product_pairs(
    transactions: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
    min_size_limit: int = 32,
) -> DataFrame:
    """Return frequent product pairs with exact support counts, confidence and lift.

    A walk-in account's basket can hold most of the catalogue, so enumerating its pairs is
    infeasible. For a support threshold of T baskets, candidate generation skips fewer than T of
    each product's largest baskets. Every frequent pair is still found, because neither product
    skips the smallest basket the two share. Skipped baskets are then checked only for pairs that
    can still reach T. Baskets with at most `min_size_limit` products are never skipped; this
    setting affects performance but not the result.
    """
    frequent = _find_frequent_products(transactions, min_baskets, min_support)
    sizes = (
        frequent.items.groupBy(*BASKET_KEY)
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    items = materialize(lookup_join(frequent.items, sizes, BASKET_KEY))
    limits = _compute_basket_size_limits(items, frequent.threshold, min_size_limit)
    products = materialize(
        frequent.supports.join(limits, "product_id", "left").fillna(
            {"size_limit": min_size_limit, "sat_out": 0}
        )
    )
    counts = _count_pairs(items, products, frequent.threshold, min_size_limit)
    pair_count = F.col("pair_baskets").cast("double")
    count_a = F.col("a.baskets")
    count_b = F.col("b.baskets")
    return _join_pair_products(counts, products).select(
        *PAIR_KEY,
        "pair_baskets",
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count * frequent.basket_count / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def frequent_product_sets(
    transactions: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all frequent itemsets of two or more products using FP-growth.

    Baskets are built from frequent products only. At most mean basket size / `min_support` products
    are frequent, which bounds the largest basket regardless of catalogue size.
    """
    frequent = _find_frequent_products(transactions, min_baskets, min_support)
    baskets = materialize(
        frequent.items.groupBy(*BASKET_KEY)
        .agg(F.collect_list("product_id").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < frequent.threshold:
        return transactions.sparkSession.createDataFrame([], PRODUCT_SET_SCHEMA)
    # FPGrowth rounds minSupport up to a count; subtract 0.5 to absorb floating-point error.
    model = FPGrowth(minSupport=(frequent.threshold - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.filter("size(items) > 1").selectExpr(
        "array_join(cast(sort_array(items) AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "freq AS basket_count",
    )


def _find_frequent_products(
    transactions: DataFrame, min_baskets: int, min_support: Fraction
) -> _FrequentProducts:
    """Compute product support counts and prune basket items below the support threshold."""
    items = materialize(transactions.select(*BASKET_KEY, "product_id").distinct())
    basket_count = items.select(*BASKET_KEY).distinct().count()
    threshold = max(min_baskets, math.ceil(basket_count * min_support), 1)
    supports = (
        items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= threshold)
    )
    frequent_items = lookup_join(items, supports, ["product_id"], "left_semi")
    return _FrequentProducts(basket_count, threshold, frequent_items, supports)


def _compute_basket_size_limits(
    items: DataFrame, threshold: int, min_size_limit: int
) -> DataFrame:
    """Return each product's basket size limit and the number of larger baskets it skips."""
    largest_first = Window.partitionBy("product_id").orderBy(F.desc("size"))
    can_skip = F.col("this_large") < threshold
    return (
        items.filter(F.col("size") > min_size_limit)
        .groupBy("product_id", "size")
        .count()
        .withColumn("this_large", F.sum("count").over(largest_first))
        .groupBy("product_id")
        .agg(
            F.max(F.when(~can_skip, F.col("size"))).alias("size_limit"),
            F.sum(F.when(can_skip, F.col("count"))).alias("sat_out"),
        )
    )


def _count_pairs(
    items: DataFrame, products: DataFrame, threshold: int, min_size_limit: int
) -> DataFrame:
    with_limits = lookup_join(
        items, products.select("product_id", "size_limit"), ["product_id"]
    )
    included_items = with_limits.filter("size <= size_limit").select(
        *BASKET_KEY, "product_id"
    )
    items_a, items_b = (
        included_items.withColumnRenamed("product_id", side) for side in PAIR_KEY
    )
    partial_counts = (
        tiled_skew_join(items_a, items_b, BASKET_KEY)
        .filter("product_a < product_b")
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("pair_baskets"))
    )
    # Any shared basket not yet counted was skipped by the product with the lower size limit.
    candidates = materialize(
        _join_pair_products(partial_counts, products)
        .withColumn("stricter", F.expr("if(a.size_limit <= b.size_limit, a, b)"))
        .filter(F.expr("pair_baskets + stricter.sat_out") >= threshold)
        .selectExpr(
            *PAIR_KEY,
            "pair_baskets",
            "stricter.product_id",
            "if(stricter.product_id = product_a, product_b, product_a) AS partner",
        )
    )
    skipped_items = with_limits.filter("size > size_limit").select(
        *BASKET_KEY, "product_id"
    )
    partners = items.filter(F.col("size") > min_size_limit).withColumnRenamed(
        "product_id", "partner"
    )
    uncounted = tiled_skew_join(candidates, skipped_items, ["product_id"]).join(
        partners, [*BASKET_KEY, "partner"], "left_semi"
    )
    return (
        candidates.select(*PAIR_KEY, "pair_baskets")
        .union(uncounted.select(*PAIR_KEY, F.lit(1)))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= threshold)
    )


def _join_pair_products(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Join `products` to both sides of each pair, as the structs `a` and `b`."""
    for side in ("a", "b"):
        details = products.selectExpr(
            f"product_id AS product_{side}", f"struct(*) AS {side}"
        )
        pairs = lookup_join(pairs, details, [f"product_{side}"])
    return pairs
