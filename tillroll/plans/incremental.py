"""Batch jobs that update stored tables incrementally from newly arrived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.months import month_label
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.plans.ledger import (
    TransactionLedger,
    get_distinct_months,
    revenue_change,
    count_rows_per_day,
)
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.upserts import UpsertTable
from tillroll.sources.warehouse import Warehouse


def revenue_increments(entries: DataFrame) -> DataFrame:
    """Aggregate new ledger entries into revenue and transaction count deltas per customer."""
    return (
        entries.filter("count_change <> 0")
        .groupBy("customer_id")
        .agg(
            money.total(revenue_change()).alias("total_amount"),
            F.sum("count_change").alias("transaction_count"),
        )
    )


class IncrementalLoad:
    """Maintains transactions by month and revenue by customer from batches of raw rows.

    `customers` and `products` are the cleaned parent tables. `line_no` must be unique across all
    batches.
    """

    def __init__(
        self, output_dir: str, customers: DataFrame, products: DataFrame
    ) -> None:
        self._warehouse = Warehouse(customers.sparkSession, output_dir)
        self._parents = (customers, products)
        self._ledger = TransactionLedger(self._warehouse)

    def transactions(self) -> DataFrame:
        """Return the valid transactions from all applied batches."""
        return TransactionLedger(self._warehouse.as_published()).transactions()

    def customer_revenue(self) -> DataFrame:
        """Return the revenue table as of the last applied batch."""
        return (
            _revenue_table(self._warehouse.as_published())
            .read()
            .filter("transaction_count > 0")
        )

    def applied_batches(self) -> list[str]:
        """Return the batch names in the order they were applied."""
        return self._warehouse.as_published().notes.get("applied_batches", [])

    def apply(
        self, batch_name: str, batch: DataFrame, *, rewrite_months: bool = False
    ) -> bool:
        """Merge a batch and update its customers' revenue; return False if already applied.

        The tables and the batch metadata are published atomically. With `rewrite_months`, each
        affected month partition is fully rewritten rather than appended to.
        """
        self._warehouse.refresh()
        applied = self._warehouse.notes.setdefault("applied_batches", [])
        if batch_name in applied:
            return False
        with scratch_scope(batch.sparkSession):
            entries = self._ledger.merge(batch, *self._parents)
            _revenue_table(self._warehouse).add(
                materialize(revenue_increments(entries))
            )
            if rewrite_months:
                self._ledger.rewrite(get_distinct_months(count_rows_per_day(entries)))
        applied.append(batch_name)
        self._warehouse.publish()
        return True

    def backfill(self, batch_name: str, late_rows: DataFrame) -> DataFrame:
        """Merge late-arriving rows and return each month's totals before and after the merge.

        Month partitions without late rows are not rewritten.
        """
        self._warehouse.refresh()
        totals_before = _aggregate_monthly_totals(self._ledger.entries(), "before")
        self.apply(batch_name, late_rows, rewrite_months=True)
        totals_after = _aggregate_monthly_totals(self._ledger.entries(), "after")
        late_counts = (
            filter_valid_dates(late_rows)
            .groupBy(month_label("transaction_date").alias("month"))
            .agg(F.count("*").alias("late_rows"))
        )
        return (
            totals_before.join(totals_after, "month", "full")
            .join(late_counts, "month", "left")
            .fillna(0)
            .filter("rows_before > 0 OR rows_after > 0")
        )


def _revenue_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse, "ledger_revenue", ["customer_id"])


def _aggregate_monthly_totals(entries: DataFrame, suffix: str) -> DataFrame:
    return entries.groupBy("month").agg(
        F.sum("count_change").alias(f"rows_{suffix}"),
        money.total(revenue_change()).alias(f"revenue_{suffix}"),
    )
