"""Helpers for inspecting a plan's shuffles and a job's writes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int
    partitions: int


class Write(NamedTuple):
    columns: list[str]
    shuffles: list[Shuffle]


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame's plan and return its shuffles."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(_iter_shuffles(execution.executedPlan()))


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record every Parquet write in the context. This executes each plan one extra time."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        writes.append(Write(writer._df.columns, collect_shuffles(writer._df)))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def find_shuffles_with_columns(writes: Iterable[Write], *columns: str) -> list[Shuffle]:
    """Return the shuffles whose schema contains all the given columns."""
    return [
        s for write in writes for s in write.shuffles if set(columns) <= set(s.columns)
    ]


def count_shuffled_rows(writes: Iterable[Write], *columns: str) -> int:
    return sum(shuffle.rows for shuffle in find_shuffles_with_columns(writes, *columns))


def _iter_shuffles(node) -> Iterator[Shuffle]:
    name = node.nodeName()
    if name == "Exchange":
        row_count = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(list(node.schema().fieldNames()), row_count, node.numPartitions())
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _iter_shuffles(children.apply(index))
