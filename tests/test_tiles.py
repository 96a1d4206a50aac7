"""Tiled many-to-many joins match regular joins and distribute a skewed key across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillroll.operators.tiles import tiled_skew_join
from tillroll.session import settings


def create_skewed_join_inputs(spark, count):
    """Key 0 has a third of the rows, key 1 is null and all others have one row."""
    key_expr = f"if(id < {count // 3}, 0, nullif(id - {count // 3} + 1, 1)) AS key"
    return (
        spark.range(count).selectExpr(key_expr, f"id AS {name}") for name in ("a", "b")
    )


@pytest.mark.parametrize(
    ("count", "rows_per_tile"), [(0, 4), (90, 1), (90, 7), (90, 1000)]
)
def test_tiled_join_matches_regular_join(spark, count, rows_per_tile):
    left_df, right_df = create_skewed_join_inputs(spark, count)
    left_df = left_df.union(left_df.filter("a % 10 = 0"))
    joined_df = tiled_skew_join(left_df, right_df, ["key"], rows_per_tile)
    assert joined_df.columns == ["key", "a", "b"]
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_skewed_key_is_distributed_across_tasks(spark, broadcast_bytes):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        joined_df = tiled_skew_join(
            *create_skewed_join_inputs(spark, 1500), ["key"], rows_per_tile=5
        )
        counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        rows_per_task = [row["count"] for row in counts_df.collect()]
    assert sum(rows_per_task) == 500 * 500 + 999
    assert max(rows_per_task) < sum(rows_per_task) / 2
