"""Streaming jobs that monitor the raw feed for data quality issues and late arrivals."""

from __future__ import annotations

from fractions import Fraction
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cells, money
from tillroll.operators.cleaning import is_sale, parse_transaction_columns
from tillroll.plans.daily_run import RUN_HOUR
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.job import StreamingJob


class QualityAlertStream(StreamingJob):
    """Counts invalid rows per arrival date and alerts when their share exceeds `tolerated_share`.

    The aggregation has no watermark, so late rows are never dropped. State is one row per day.
    """

    TABLE = "arrival_quality"

    output_mode = "complete"
    # Counts are partially aggregated before the shuffle, so a few state partitions always suffice.
    query_settings: ClassVar[dict[str, str]] = {"spark.sql.shuffle.partitions": "4"}
    tolerated_share = Fraction(1, 5)

    def prepare(self, source: DataFrame) -> DataFrame:
        invalid_date = F.col("transaction_date").isNull()
        invalid_number = ~is_sale()
        null_id = F.expr("customer_id IS NULL OR product_id IS NULL")
        numerator, denominator = self.tolerated_share.as_integer_ratio()
        return (
            parse_transaction_columns(source)
            .groupBy(F.col("received_at").cast("date").alias("arrival_date"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(invalid_date).alias("invalid_dates"),
                F.count_if(invalid_number).alias("invalid_numbers"),
                F.count_if(null_id).alias("null_ids"),
                F.count_if(invalid_date | invalid_number | null_id).alias("bad_rows"),
            )
            .withColumn(
                "alert",
                F.col("bad_rows") * denominator > F.col("row_count") * numerator,
            )
        )

    def apply_batch(self, batch: DataFrame) -> None:
        self.warehouse.replace(self.TABLE, batch)

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.TABLE)


class LateArrivalStream(StreamingJob):
    """Stores rows that missed the next morning's run and counts them per transaction date."""

    TABLE = "arrival_delays"
    LATE_TABLE = "late_transactions"

    def apply_batch(self, batch: DataFrame) -> None:
        day = F.col("day")
        amount = cells.read_number("amount")
        parsed = batch.withColumn("day", cells.read_date("transaction_date")).dropna(
            subset="day"
        )
        is_late = F.expr(
            f"received_at >= cast(day AS timestamp_ntz) + INTERVAL {24 + RUN_HOUR} HOURS"
        )
        self.warehouse.append_and_compact(
            self.LATE_TABLE, parsed.filter(is_late).drop("day")
        )

        metrics = parsed.select(
            day.alias("transaction_date"),
            F.lit(1).alias("row_count"),
            is_late.cast("int").alias("late_rows"),
            F.when(is_late & (amount > 0), amount).alias("late_amount"),
            F.datediff(F.col("received_at").cast("date"), day).alias("max_delay_days"),
        )
        # The table has one row per calendar day, so a full overwrite is cheap.
        if self.TABLE in self.warehouse:
            metrics = metrics.unionByName(self.warehouse.read(self.TABLE))
        totals = metrics.groupBy("transaction_date").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            money.total("late_amount").alias("late_amount"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
        self.warehouse.replace(self.TABLE, totals)

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.TABLE)
