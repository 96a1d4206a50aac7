"""A transaction ledger that merges raw batches incrementally, with the same result as a full load.

A late-arriving row with a lower `line_no` displaces its stored duplicate, even if it is then
rejected itself. The ledger therefore keeps the first occurrence of every purchase, loaded or not,
and a merge appends an entry for each purchase whose first occurrence has changed. Duplicates share
a date, so entries are partitioned by month and sorted by date, and a merge reads only the dates in
its batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import read_date
from tillroll.functions.months import month_label
from tillroll.operators import cleaning, rejects
from tillroll.operators.cleaning import PURCHASE_KEY
from tillroll.operators.frames import MAX_BROADCAST_KEYS, prefilter_by_keys, union_all
from tillroll.operators.integrity import with_parent_flags
from tillroll.operators.rejects import TRANSACTION_COLUMNS
from tillroll.operators.screening import screen_transactions
from tillroll.operators.sieve import (
    KeyDigestFilter,
    compute_key_digests,
    anti_join_keys,
)
from tillroll.scratch import materialize
from tillroll.sources.pruning import FIRST_SAFE_DATE
from tillroll.sources.warehouse import Warehouse

LEDGER_TABLE = "transaction_ledger"
# Larger batches have too many keys to broadcast, so they use `screen_transactions` instead.
LARGE_BATCH_ROWS = MAX_BROADCAST_KEYS

_DISPLACED_TYPE = (
    "struct<line_no:bigint, transaction_id:bigint, quantity:bigint, loaded:boolean>"
)


class TransactionLedger:
    """The ledger table of a warehouse. The caller is responsible for publishing.

    Each entry is a transaction with its reject `reason`, if any; the duplicate that it
    `displaced`, if any; and `count_change`, its effect (1, 0 or -1) on the number of valid
    transactions.
    """

    def __init__(self, warehouse: Warehouse, max_folders_per_month: int = 32) -> None:
        self._warehouse = warehouse
        self._max_folders_per_month = max_folders_per_month

    def exists(self) -> bool:
        return LEDGER_TABLE in self._warehouse

    def entries(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the ledger entries, optionally restricted to `months`."""
        return self._warehouse.read(LEDGER_TABLE, months)

    def entries_like(self, keys: DataFrame) -> DataFrame:
        """Return the entries that match a row of `keys`, which must include `transaction_date`.

        Only those dates are read. The result may contain very rare false positives.
        """
        daily_counts = count_rows_per_day(keys)
        return prefilter_by_keys(
            self._entries_on(daily_counts), keys, daily_counts.total()
        )

    def transactions(self) -> DataFrame:
        """Return the valid transactions among all rows merged so far."""
        return (
            _drop_displaced(self.entries())
            .filter("reason IS NULL")
            .select(*TRANSACTION_COLUMNS)
        )

    def merge(
        self, batch: DataFrame, customers: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Idempotently merge raw transactions and return the new entries."""
        incoming = cleaning.filter_valid_dates(batch.select(*TRANSACTION_COLUMNS))
        flagged = self._flagged_winners(
            materialize(incoming, compact=True), customers, products
        )
        classified = flagged.withColumn(
            "reason", rejects.first_occurrence_reject_reason()
        )
        entries = self._warehouse.append(
            LEDGER_TABLE, _to_ledger_entries(classified), "month"
        )
        dir_counts = Counter(self._warehouse.partitions(LEDGER_TABLE))
        self.rewrite(
            [
                month
                for month, n in dir_counts.items()
                if n > self._max_folders_per_month
            ]
        )
        return entries

    def rewrite(self, months: Collection[str]) -> None:
        """Compact each of `months` into a single directory, dropping displaced entries."""
        if months:
            df = _to_ledger_entries(
                _with_null_displaced(_drop_displaced(self.entries(months)))
            )
            self._warehouse.replace_partitions(LEDGER_TABLE, df, "month", months)

    def _entries_on(self, days: Collection[str]) -> DataFrame:
        return self.entries(get_distinct_months(days)).filter(
            _build_date_predicate(days)
        )

    def _flagged_winners(
        self, incoming: DataFrame, customers: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Return a batch's new first occurrences with their `displaced` rows and parent flags."""
        row_count = incoming.count()
        if row_count > LARGE_BATCH_ROWS:
            existing = (
                self._entries_on(count_rows_per_day(incoming))
                if self.exists()
                else None
            )
            suspect, valid, matches = screen_transactions(
                incoming, customers, products, existing
            )
            flagged = with_parent_flags(
                _find_new_first_occurrences(suspect, matches), customers, products
            )
            return union_all([flagged, _with_null_displaced(valid)])
        matches = (
            self.entries_like(incoming.select(*PURCHASE_KEY)) if self.exists() else None
        )
        parents = (
            prefilter_by_keys(df.select(key), incoming.select(key), row_count)
            for df, key in ((customers, "customer_id"), (products, "product_id"))
        )
        return with_parent_flags(
            _find_new_first_occurrences(incoming, matches), *parents
        )


def count_rows_per_day(df: DataFrame) -> Counter[str]:
    """Count transactions per day. The collected result is bounded by the number of dates."""
    return Counter(
        dict(df.groupBy(F.col("transaction_date").cast("string")).count().collect())
    )


def get_distinct_months(days: Iterable[str]) -> set[str]:
    return {day.rpartition("-")[0] for day in days}


def revenue_change() -> Column:
    """Return a ledger entry's revenue delta. All duplicates of a purchase have the same amount."""
    return F.col("count_change") * F.col("amount")


def get_rejected_rows(batch: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a merged batch's rejected rows and the previously loaded rows that it displaced.

    Each has a reject reason. Across all batches, every row that is not a valid transaction
    appears exactly once.
    """
    outcomes = entries.selectExpr("line_no", "reason AS verdict", "true AS is_first")
    if entries.count() > LARGE_BATCH_ROWS:
        key_filter = KeyDigestFilter(
            compute_key_digests(_get_rejected_line_numbers(batch, entries))
        )
        batch, outcomes = (
            key_filter.split(df, ["line_no"])[0] for df in (batch, outcomes)
        )
    reason = (
        F.when(F.col("is_first"), F.col("verdict"))
        .when(read_date("transaction_date").isNull(), rejects.INVALID_DATE)
        .otherwise(rejects.DUPLICATE)
    )
    rejected = (
        batch.join(outcomes, "line_no", "left")
        .select(*TRANSACTION_COLUMNS, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
    displaced = entries.filter("displaced.loaded").select(
        "displaced.*", *PURCHASE_KEY, F.lit(rejects.DUPLICATE).alias("reason")
    )
    return rejected.union(displaced.to(rejected.schema.toNullable()))


def _get_rejected_line_numbers(batch: DataFrame, entries: DataFrame) -> DataFrame:
    unmatched = batch.select("line_no").join(entries, "line_no", "left_anti")
    return unmatched.union(entries.filter("reason IS NOT NULL").select("line_no"))


def _build_date_predicate(days: Collection[str]) -> str:
    """Build a predicate that can be pushed down to Parquet and matches at least `days`."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days)) or "NULL"
    has_early_dates = any(day < FIRST_SAFE_DATE for day in days)
    early_clause = (
        f" OR transaction_date < DATE '{FIRST_SAFE_DATE}'" if has_early_dates else ""
    )
    return f"transaction_date IN ({literals}){early_clause}"


def _find_new_first_occurrences(
    incoming: DataFrame, entries: DataFrame | None
) -> DataFrame:
    """Return incoming rows that precede all their duplicates, with any stored row they displace."""
    if entries is None:
        return _with_null_displaced(cleaning.deduplicate_purchases(incoming))
    existing = entries.selectExpr(
        *TRANSACTION_COLUMNS, "line_no AS stored_line", "reason IS NULL AS loaded"
    )
    return (
        union_all([incoming, existing])
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("transaction_id", "line_no").alias("transaction_id"),
            F.min_by("quantity", "line_no").alias("quantity"),
            F.struct(
                F.min("stored_line"),
                F.min_by("transaction_id", "stored_line"),
                F.min_by("quantity", "stored_line"),
                F.min_by("loaded", "stored_line"),
            )
            .cast(_DISPLACED_TYPE)
            .alias("rival"),
        )
        .filter("rival.line_no IS NULL OR line_no < rival.line_no")
        .withColumn("displaced", F.expr("if(rival.line_no IS NULL, NULL, rival)"))
    )


def _drop_displaced(entries: DataFrame) -> DataFrame:
    return anti_join_keys(
        entries, entries.select("displaced.line_no").filter("line_no IS NOT NULL")
    )


def _with_null_displaced(df: DataFrame) -> DataFrame:
    return df.withColumn("displaced", F.lit(None).cast(_DISPLACED_TYPE))


def _to_ledger_entries(df: DataFrame) -> DataFrame:
    entries = df.select(
        *TRANSACTION_COLUMNS,
        "reason",
        "displaced",
        F.expr(
            "tinyint(int(reason IS NULL) - int(displaced.loaded IS TRUE)) AS count_change"
        ),
        month_label("transaction_date").alias("month"),
    )
    # Rebalancing coalesces a small month into one file and splits a large one over many tasks.
    rebalanced = entries.hint("rebalance", "month")
    return rebalanced.sortWithinPartitions("month", "transaction_date", "customer_id")
