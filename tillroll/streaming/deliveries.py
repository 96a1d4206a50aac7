"""Streaming ingestion of individual branch delivery files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.delivery_load import REJECTED_FILES_TABLE
from tillroll.schemas import INPUT_COLUMNS
from tillroll.scratch import materialize
from tillroll.sources import deliveries
from tillroll.sources.upserts import UpsertTable
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.job import StreamingJob


class DeliveryStream(StreamingJob):
    """Stages records from valid files and marks a delivery ready once all three files are staged.

    Records are appended to `staged_customers`, `staged_products` and `staged_transactions`.
    Unreadable files are quarantined in `rejected_files` with their content and rejection reason.
    """

    source_table = "delivery_files"

    def apply_batch(self, batch: DataFrame) -> None:
        parsed = materialize(deliveries.parse_files(batch))
        records = deliveries.extract_records(parsed)
        outputs = {
            f"staged_{name}": deliveries.select_table_records(records, name)
            for name in INPUT_COLUMNS
        }
        outputs[REJECTED_FILES_TABLE] = deliveries.get_unreadable_files(batch, parsed)
        for table, df in outputs.items():
            self.warehouse.append_and_compact(table, df)
        self._progress(self.warehouse).add(deliveries.count_files_per_delivery(parsed))

    def read_result(self, warehouse: Warehouse) -> DataFrame:
        is_ready = F.col("files_ok") == len(deliveries.REQUIRED_FILES)
        return self._progress(warehouse).read().withColumn("ready", is_ready)

    @staticmethod
    def _progress(warehouse: Warehouse) -> UpsertTable:
        return UpsertTable(warehouse, "delivery_progress", ["delivery_id"])
