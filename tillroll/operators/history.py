"""Customer history analytics over dated snapshots of the revenue table.

A customer has at most one row per date, so window partitions are bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.money import DEFAULT_THRESHOLDS, SegmentThresholds
from tillroll.functions.months import month_label


def revenue_history_intervals(archive: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive unchanged snapshots into SCD Type 2 intervals.

    `valid_to` is the first snapshot date after the interval, or null if the interval is current.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    expected_next = F.struct(
        F.col("next_date").alias("day"), "total_amount", "transaction_count"
    )
    current = F.struct(
        F.col("snapshot_date").alias("day"), "total_amount", "transaction_count"
    )
    is_interval_start = ~F.lag(expected_next).over(customer_window).eqNullSafe(current)
    return (
        _with_adjacent_snapshot_dates(archive)
        .withColumn("run_start", F.when(is_interval_start, F.col("snapshot_date")))
        .withColumn("valid_from", F.max("run_start").over(customer_window))
        .groupBy("customer_id", "valid_from", "total_amount", "transaction_count")
        .agg(F.max_by("next_date", "snapshot_date").alias("valid_to"))
        .select(
            "customer_id", "valid_from", "valid_to", "total_amount", "transaction_count"
        )
    )


def segment_migration(
    archive: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count customer transitions between value segments across consecutive snapshots."""
    # Each row starts the transition to the next snapshot and ends the one from the previous.
    endpoints = _with_adjacent_snapshot_dates(archive).selectExpr(
        "customer_id",
        """stack(2, snapshot_date, next_date, total_amount, NULL,
                    previous_date, snapshot_date, NULL, total_amount)
           AS (from_date, to_date, earlier, later)""",
    )
    transitions = (
        endpoints.filter("from_date IS NOT NULL AND to_date IS NOT NULL")
        .groupBy("from_date", "to_date", "customer_id")
        .agg(F.max("earlier").alias("earlier"), F.max("later").alias("later"))
    )
    from_total = F.col("earlier")
    to_total = F.col("later")
    return transitions.groupBy(
        "from_date",
        "to_date",
        F.coalesce(money.value_segment(from_total, thresholds), F.lit("Absent")).alias(
            "from_segment"
        ),
        F.coalesce(money.value_segment(to_total, thresholds), F.lit("Absent")).alias(
            "to_segment"
        ),
    ).agg(
        F.count("*").alias("customers"),
        money.total(F.zeroifnull(to_total) - F.zeroifnull(from_total)).alias(
            "revenue_change"
        ),
    )


def revenue_by_segment_at_purchase(
    visits: DataFrame,
    archive: DataFrame,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment as of the purchase date, inclusive.

    The as-of join is one pass over each customer's snapshots and `customer_visits` in date order.
    """
    purchases = visits.selectExpr(
        "customer_id", "transaction_date AS day", "amount", "purchases"
    )
    snapshots = archive.selectExpr(
        "customer_id", "snapshot_date AS day", "total_amount"
    )
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", F.asc_nulls_first("purchases"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    segment = money.value_segment(F.col("total_amount"), thresholds)
    return (
        purchases.unionByName(snapshots, allowMissingColumns=True)
        .withColumn(
            "total_amount", F.last("total_amount", ignorenulls=True).over(as_of_window)
        )
        .filter("purchases IS NOT NULL")
        .groupBy(
            month_label("day").alias("month"),
            F.coalesce(segment, F.lit("No History")).alias("customer_segment"),
        )
        .agg(
            money.total("amount").alias("revenue"),
            F.sum("purchases").alias("transaction_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def snapshot_completeness(archive: DataFrame) -> DataFrame:
    """Count the missing customers and decreased totals in each snapshot.

    Upserts never delete customers, so a snapshot missing a previously seen customer is incomplete.
    """
    previous_total = F.lag("total_amount").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    return (
        archive.withColumn("last_total", previous_total)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("customers"),
            F.expr("count_if(last_total IS NULL) AS newcomers"),
            F.expr("count_if(total_amount < last_total) AS lowered_totals"),
        )
        .withColumn(
            "expected_customers",
            F.sum("newcomers").over(Window.orderBy("snapshot_date")),
        )
        .selectExpr(
            "snapshot_date",
            "customers",
            "expected_customers",
            "expected_customers - customers AS missing_customers",
            "lowered_totals",
            "expected_customers = customers AS complete",
        )
    )


def _with_adjacent_snapshot_dates(archive: DataFrame) -> DataFrame:
    """Add the previous and next snapshot dates to each row."""
    date_window = Window.orderBy("snapshot_date")
    dates = (
        archive.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(date_window))
        .withColumn("next_date", F.lead("snapshot_date").over(date_window))
    )
    # Safe to broadcast: at most one row per calendar day, regardless of snapshot size.
    return archive.join(F.broadcast(dates), "snapshot_date")
