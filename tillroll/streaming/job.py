"""Base class for streaming jobs that read a landing directory and publish exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.scratch import scratch_scope
from tillroll.session import settings
from tillroll.sources.warehouse import Warehouse


class StreamingJob(ABC):
    """Incrementally updates the tables in `output_dir` from Parquet files in `landing_dir`.

    Spark replays the last micro-batch if it stopped before committing it. To keep writes
    idempotent, the batch ID is published atomically with the batch's changes, and a batch that
    is already published is skipped. Each job needs its own output directory, which also holds
    its checkpoint.
    """

    source_table = "raw_transactions"
    output_mode = "append"
    query_settings: ClassVar[dict[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        max_files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, output_dir)
        self._landing_dir = str(landing_dir)
        self._max_files_per_batch = max_files_per_batch

    @abstractmethod
    def apply_batch(self, batch: DataFrame) -> None:
        """Write one micro-batch's changes to `self.warehouse` without publishing them."""

    @abstractmethod
    def read_result(self, warehouse: Warehouse) -> DataFrame:
        """Read the job's output table from `warehouse`."""

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the source stream before its micro-batches are passed to `apply_batch`."""
        return source

    def landed(self, table_name: str, landing_dir: str) -> DataFrame:
        """Stream the Parquet files in `landing_dir` using the given raw table's schema."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name])
        # By default, Spark silently ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if self._max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._max_files_per_batch)
        return reader.parquet(str(landing_dir))

    def result(self) -> DataFrame:
        """Return the latest published output. Safe to call while the job is running."""
        return self.read_result(self.warehouse.as_published())

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every `interval` or, if unset, `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(self.landed(self.source_table, self._landing_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.folder.path_of("_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._publish_batch)
        )
        # The query copies the session config at startup, so the overrides can be temporary.
        with settings(self.spark, self.query_settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.warehouse.refresh()
        last_batch_id = self.warehouse.notes.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {self.warehouse.folder.path} is out of date"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.apply_batch(batch)
        self.warehouse.notes["last_batch"] = batch_id
        self.warehouse.publish()
