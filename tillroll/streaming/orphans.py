"""Join the transaction and customer registration streams, either of which may lag the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_customers
from tillroll.operators.facts import customer_dimension
from tillroll.operators.frames import lookup_join, union_all
from tillroll.operators.rejects import TRANSACTION_COLUMNS
from tillroll.operators.sieve import split_by_key_status, anti_join_keys
from tillroll.plans.ledger import TransactionLedger
from tillroll.scratch import materialize
from tillroll.sources.upserts import UpsertTable
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.job import StreamingJob


class OrphanRecoveryStream(StreamingJob):
    """Buffers orphan transactions indefinitely and loads them once a valid customer row arrives.

    A stream-stream join would evict unmatched transactions at the watermark, so they are buffered
    in a table instead. Both landing directories must exist. `products` must be cleaned and static.
    """

    WAITING_TABLE = "waiting_transactions"

    def __init__(
        self,
        landing_dir: str,
        output_dir: str,
        customers_dir: str,
        products: DataFrame,
        max_files_per_batch: int | None = None,
    ) -> None:
        super().__init__(
            products.sparkSession, landing_dir, output_dir, max_files_per_batch
        )
        self._customers_dir = customers_dir
        self._products = materialize(products.select("product_id").distinct())

    def prepare(self, source: DataFrame) -> DataFrame:
        """Union the transaction and customer streams. Customer rows have a null `line_no`."""
        return union_all([source, self.landed("raw_customers", self._customers_dir)])

    def apply_batch(self, batch: DataFrame) -> None:
        self._register(clean_customers(batch.filter("line_no IS NULL")))
        transactions = batch.filter("line_no IS NOT NULL")
        # Bypass the ledger's customer check by using the transactions as the customer lookup.
        # Registration is checked below.
        entries = TransactionLedger(self.warehouse).merge(
            transactions, transactions, self._products
        )
        superseded = entries.filter("displaced.loaded").select("displaced.line_no")
        pending = entries.filter("reason IS NULL").select(*TRANSACTION_COLUMNS)
        if self.WAITING_TABLE in self.warehouse:
            waiting = self.warehouse.read(self.WAITING_TABLE)
            pending = pending.unionByName(anti_join_keys(waiting, superseded))

        customer_ids = materialize(pending.select("customer_id").distinct())
        registrations = customer_ids.join(
            _get_registrations_table(self.warehouse).read(customer_ids),
            "customer_id",
            "left",
        )
        key_status = registrations.selectExpr(
            "customer_id", "registration_date IS NOT NULL AS passed"
        )
        matched, unmatched = split_by_key_status(pending, key_status)
        self.warehouse.replace(self.WAITING_TABLE, unmatched)
        # Overwrite each superseded duplicate with a tombstone row containing only `line_no`.
        _get_loaded_transactions_table(self.warehouse).upsert(
            union_all([matched, superseded])
        )

    def transactions(self) -> DataFrame:
        """Return the loaded transactions from the latest published snapshot."""
        return _read_loaded_transactions(self.warehouse.as_published())

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        loaded = lookup_join(
            _read_loaded_transactions(warehouse),
            _get_registrations_table(warehouse).read(),
            ["customer_id"],
        )
        by_status = {"loaded": loaded, "waiting": warehouse.read(self.WAITING_TABLE)}
        combined = union_all(
            df.withColumn("status", F.lit(s)) for s, df in by_status.items()
        )
        return combined.select(
            "line_no", "customer_id", "amount", "status", "registration_date"
        )

    def _register(self, customers: DataFrame) -> None:
        table = _get_registrations_table(self.warehouse)
        updates = customer_dimension(customers)
        if table.exists():
            updates = materialize(updates)
            updates = customer_dimension(updates.unionByName(table.read(updates)))
        table.upsert(updates)


def _get_registrations_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse, "registrations", ["customer_id"])


def _get_loaded_transactions_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse, "loaded_transactions", ["line_no"])


def _read_loaded_transactions(warehouse: Warehouse) -> DataFrame:
    return (
        _get_loaded_transactions_table(warehouse)
        .read()
        .filter("customer_id IS NOT NULL")
    )
