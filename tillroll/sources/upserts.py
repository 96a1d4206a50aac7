"""A merge-on-read table that supports frequent small upserts without full rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.pruning import build_pruning_predicate
from tillroll.sources.warehouse import Warehouse


class UpsertTable:
    """A keyed table where each upsert appends a layer and reads return the latest row per key.

    Compaction is tiered: every `fan_in` layers in the same tier are merged, so older data is
    rewritten less and less often. Files are sorted by `key` to enable data skipping on key
    lookups, so the column that is most selective for a batch should come first in `key`.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: Sequence[str], fan_in: int = 16
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._key = list(key)
        self._fan_in = fan_in

    def exists(self) -> bool:
        return self._name in self._warehouse

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to `keys`."""
        df = self._warehouse.read(self._name)
        if keys is not None:
            df = df.filter(build_pruning_predicate(keys, self._key[0])).join(
                keys, self._key, "left_semi"
            )
        if len(self._warehouse.paths(self._name)) > 1:
            df = self._newest(df)
        return df.drop("_layer")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must have one row per key."""
        layer = df.withColumn("_layer", F.lit(self._warehouse.appends(self._name)))
        self._warehouse.append_and_compact(
            self._name,
            layer.sortWithinPartitions(self._key),
            self._fan_in,
            merge=lambda layers: self._newest(layers).orderBy(self._key),
        )

    def add(self, increments: DataFrame) -> None:
        """Add `increments` to the stored totals for each key. New keys start from zero."""
        df = (
            increments.unionByName(self.read(increments))
            if self.exists()
            else increments
        )
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in increments.dtypes
            if name not in self._key
        ]
        self.upsert(df.groupBy(*self._key).agg(*sums))

    def _newest(self, layers: DataFrame) -> DataFrame:
        value_columns = [name for name in layers.columns if name not in self._key]
        return layers.groupBy(*self._key).agg(
            *(F.max_by(c, "_layer").alias(c) for c in value_columns)
        )
