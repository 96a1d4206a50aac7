"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.operators.trends import SUBTOTAL_LABEL
from tillroll.scratch import materialize

# 2^14 registers or retained hashes give distinct counts a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000

# With this many counters, a frequent id's count is off by less than 0.04% of all rows.
_TRACKED_IDS = 10_000


def buyer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of buyers per month and category."""
    return facts.groupBy("month", "category").agg(
        F.count("*").alias("transaction_count"),
        F.hll_sketch_agg("customer_id", _LOG_SKETCH_SIZE).alias("buyers"),
    )


def unique_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers for each row of `buyer_sketches` and for all subtotals."""
    return (
        sketches.cube("month", "category")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("unique_customers"),
        )
        .fillna(SUBTOTAL_LABEL, ["month", "category"])
    )


def amount_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per category. Each result is an observed amount."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        facts.groupBy("category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("amount", quantiles, _PERCENTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .select(
            "category",
            "transaction_count",
            F.inline(F.arrays_zip("percentile", "amount")),
        )
        .select("category", "percentile", "transaction_count", "amount")
    )


def heavy_hitters(
    df: DataFrame,
    id_columns: Sequence[str] = ("customer_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find ids that account for more than `min_share` of a column's non-null values.

    The result may also include ids just below the threshold.
    """
    share_threshold = 0.9 * min_share
    top_k = math.ceil(1 / share_threshold)
    capacity = max(_TRACKED_IDS, 40 * top_k)
    return union_all(
        df.select(F.col(name).alias("id"))
        .filter("id IS NOT NULL")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(id, {top_k}, {capacity}) AS top"),
        )
        .select("total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * share_threshold)
        .selectExpr(f"'{name}' AS column_name", "item AS id", "count AS estimated_rows")
        for name in id_columns
    )


def category_overlap(facts: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories.

    Transactions are first aggregated to one theta sketch per category, so only sketches are joined.
    """
    sketches = materialize(
        facts.groupBy("category")
        .agg(F.theta_sketch_agg("customer_id", _LOG_SKETCH_SIZE).alias("buyers"))
        .withColumn("position", F.row_number().over(Window.orderBy("category")))
    )
    left = sketches.selectExpr(
        "category AS category_a", "buyers AS buyers_a", "position"
    )
    right = sketches.filter("position > 1").selectExpr(
        "category AS category_b",
        "buyers AS buyers_b",
        "explode(sequence(1, position - 1)) AS position",
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", _LOG_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return left.join(right, "position").select(
        "category_a",
        "category_b",
        union_size.alias("either_customers"),
        F.least(intersection_size, union_size).alias("shared_customers"),
    )
