"""Streaming jobs that clean raw transactions and maintain the downstream revenue tables.

Duplicates can arrive arbitrarily late, so no watermark can bound the deduplication state. It is
therefore kept in the month-partitioned ledger table rather than in a state store. Each job merges
a batch into the ledger and derives its own updates from the new entries.
"""

from __future__ import annotations

from abc import abstractmethod
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.money import DEFAULT_THRESHOLDS, SegmentThresholds
from tillroll.operators.facts import product_dimension
from tillroll.operators.frames import lookup_join, union_all
from tillroll.operators.ordering import with_running_columns
from tillroll.operators.revenue import REVENUE_COLUMNS
from tillroll.plans.incremental import revenue_increments
from tillroll.plans.ledger import TransactionLedger, revenue_change, get_rejected_rows
from tillroll.scratch import materialize
from tillroll.sources.upserts import UpsertTable
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.job import StreamingJob


class BaseTransactionStream(StreamingJob):
    """Base class for jobs that validate transactions against cleaned `customers` and `products`.

    Both lookups are materialized once at construction to avoid recomputing them for each batch.
    """

    def __init__(
        self,
        landing_dir: str,
        output_dir: str,
        customers: DataFrame,
        products: DataFrame,
        *,
        thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
        max_files_per_batch: int | None = None,
    ) -> None:
        super().__init__(
            customers.sparkSession, landing_dir, output_dir, max_files_per_batch
        )
        self.customers = materialize(customers.select("customer_id").distinct())
        self.products = materialize(self.product_lookup(products))
        self.thresholds = thresholds
        self.ledger = TransactionLedger(self.warehouse)

    @abstractmethod
    def apply_entries(self, entries: DataFrame, batch: DataFrame) -> None:
        """Update the job's tables from the ledger entries produced by `batch`."""

    def product_lookup(self, products: DataFrame) -> DataFrame:
        """Return one row per product ID with the columns the job needs."""
        return products.select("product_id").distinct()

    def apply_batch(self, batch: DataFrame) -> None:
        self.apply_entries(
            self.ledger.merge(batch, self.customers, self.products), batch
        )


class TransactionStream(BaseTransactionStream):
    """Maintains the valid transactions and quarantines all other rows with a rejection reason."""

    REJECTED_TABLE = "rejected_transactions"

    def apply_entries(self, entries: DataFrame, batch: DataFrame) -> None:
        self.warehouse.append_and_compact(
            self.REJECTED_TABLE, get_rejected_rows(batch, entries)
        )

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        return TransactionLedger(warehouse).transactions()


class CustomerRevenueStream(BaseTransactionStream):
    """Maintains each customer's revenue and value segment.

    A customer's streamed totals override the opening totals. Both are stored, because the opening
    totals apply again if a late duplicate retracts the customer's only valid transaction.
    """

    def open_with(self, revenue: DataFrame) -> None:
        """Seed the table with historical revenue. No-op if the table already exists."""
        self.warehouse.refresh()
        table = self._table(self.warehouse)
        if not table.exists():
            opening_totals = revenue.selectExpr(
                "customer_id",
                "total_amount AS opening_amount",
                "transaction_count AS opening_count",
                "0 AS streamed_amount",
                "0 AS streamed_count",
            )
            table.upsert(self._combined(opening_totals))
            self.warehouse.publish()

    def apply_entries(self, entries: DataFrame, batch: DataFrame) -> None:
        table = self._table(self.warehouse)
        partial_totals = revenue_increments(entries).selectExpr(
            "customer_id",
            f"cast(NULL AS {money.TOTAL_TYPE}) AS opening_amount",
            "cast(NULL AS bigint) AS opening_count",
            "total_amount AS streamed_amount",
            "transaction_count AS streamed_count",
        )
        if table.exists():
            partial_totals = materialize(partial_totals)
            partial_totals = union_all([partial_totals, table.read(partial_totals)])
        table.upsert(self._combined(partial_totals))

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        revenue = self._table(warehouse).read().filter("transaction_count IS NOT NULL")
        return revenue.select(*REVENUE_COLUMNS, "customer_segment")

    def _combined(self, partial_totals: DataFrame) -> DataFrame:
        """Aggregate opening and streamed totals into one row per customer and assign a segment."""
        return (
            partial_totals.groupBy("customer_id")
            .agg(
                F.max("opening_amount").cast(money.TOTAL_TYPE).alias("opening_amount"),
                F.max("opening_count").alias("opening_count"),
                money.total("streamed_amount").alias("streamed_amount"),
                F.sum("streamed_count").alias("streamed_count"),
            )
            .selectExpr(
                "*",
                "if(streamed_count > 0, streamed_amount, opening_amount) AS total_amount",
                "if(streamed_count > 0, streamed_count, opening_count) AS transaction_count",
            )
            .withColumn(
                "customer_segment",
                money.value_segment(F.col("total_amount"), self.thresholds),
            )
        )

    @staticmethod
    def _table(warehouse: Warehouse) -> UpsertTable:
        return UpsertTable(warehouse, "live_customer_revenue", ["customer_id"])


class DailyCategoryRevenueStream(BaseTransactionStream):
    """Maintains revenue, transaction count and exact distinct customers per day and category.

    Late-arriving data updates the totals for past days.
    """

    _KEY = ("transaction_date", "category")

    def product_lookup(self, products: DataFrame) -> DataFrame:
        return product_dimension(products).select("product_id", "category")

    def apply_entries(self, entries: DataFrame, batch: DataFrame) -> None:
        # The distinct count changes when a customer's transaction count for a day and category
        # moves to or from zero. Look up only the changed keys to avoid recounting whole days.
        key_cols = ["customer_id", "transaction_date"]
        changes = entries.filter("count_change <> 0")
        rows = changes.selectExpr(
            *key_cols, "product_id", "amount", "count_change", "0 AS had"
        )
        published_ledger = TransactionLedger(self.warehouse.as_published())
        if published_ledger.exists():
            history = published_ledger.entries_like(changes.select(*key_cols))
            prior_counts = history.selectExpr(
                *key_cols, "product_id", "count_change AS had"
            )
            rows = union_all([rows, prior_counts])
        increments = (
            lookup_join(rows, self.products, ["product_id"])
            .groupBy(*self._KEY, "customer_id")
            .agg(
                F.sum(revenue_change()).alias("revenue"),
                F.zeroifnull(F.sum("count_change")).alias("gained"),
                F.sum("had").alias("had"),
            )
            .groupBy(*self._KEY)
            .agg(
                money.total("revenue").alias("revenue"),
                F.sum("gained").alias("transaction_count"),
                F.expr("sum(int(had + gained > 0) - int(had > 0)) AS unique_customers"),
            )
        )
        self._table(self.warehouse).add(materialize(increments))

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        return self._table(warehouse).read().filter("transaction_count > 0")

    def _table(self, warehouse: Warehouse) -> UpsertTable:
        return UpsertTable(warehouse, "daily_category_revenue", self._KEY)


class SegmentUpgradeStream(BaseTransactionStream):
    """Records the transactions at which a customer first reaches the medium and high segments.

    Events cannot be retracted, so batches must arrive in ascending `line_no` order.
    """

    UPGRADES_TABLE = "segment_upgrades"

    def apply_entries(self, entries: DataFrame, batch: DataFrame) -> None:
        state_table = UpsertTable(self.warehouse, "customer_standings", ["customer_id"])
        changes = entries.filter("count_change <> 0").select(
            "customer_id",
            "line_no",
            "transaction_date",
            revenue_change().alias("amount"),
        )
        # Customers who have reached the high segment can never upgrade again. Skipping them also
        # filters out the hot keys, since the most active customers reach it early.
        eligible = _with_prior_total_and_peak(changes, state_table).filter(
            F.col("peak") < self.thresholds.high
        )
        running_totals = with_running_columns(
            eligible,
            group_by=["customer_id"],
            order_by=["line_no"],
            running={"added": F.col("amount")},
        ).withColumn("running_total", money.cast_to_total(F.expr("total + added")))

        new_state = materialize(self._progress(running_totals))
        upgrades = new_state.select("customer_id", F.inline("upgrades")).filter(
            "reached"
        )
        self.warehouse.append_and_compact(self.UPGRADES_TABLE, upgrades.drop("reached"))
        state_table.upsert(new_state.drop("upgrades"))

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.UPGRADES_TABLE)

    def _progress(self, running_totals: DataFrame) -> DataFrame:
        """Compute each customer's new `total`, `peak` and `upgrades` in a single aggregation."""

        def build_upgrade(segment: str, threshold: Decimal) -> Column:
            is_upgrade = (F.col("peak") < threshold) & (
                F.col("running_total") >= threshold
            )
            event_cols = ("line_no", "transaction_date", "running_total")
            return F.struct(
                F.lit(segment).alias("customer_segment"),
                *(
                    F.min_by(c, F.when(is_upgrade, F.col("line_no"))).alias(c)
                    for c in event_cols
                ),
                F.bool_or(is_upgrade).alias("reached"),
            )

        upgrades = map(
            build_upgrade, (money.MEDIUM_VALUE, money.HIGH_VALUE), self.thresholds
        )
        return running_totals.groupBy("customer_id").agg(
            F.array(*upgrades).alias("upgrades"),
            F.max_by("running_total", "line_no").alias("total"),
            F.max(F.greatest("running_total", "peak")).alias("peak"),
        )


def _with_prior_total_and_peak(
    changes: DataFrame, state_table: UpsertTable
) -> DataFrame:
    """Add each customer's `total` and `peak` revenue before this batch, defaulting to zero."""
    if not state_table.exists():
        return changes.withColumns(
            dict.fromkeys(("total", "peak"), money.cast_to_total(F.lit(0)))
        )
    prior_state = state_table.read(
        materialize(changes.select("customer_id").distinct())
    )
    return lookup_join(changes, prior_state, ["customer_id"], "left").fillna(
        0, ["total", "peak"]
    )
