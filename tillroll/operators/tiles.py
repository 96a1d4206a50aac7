"""Repartitioning and key salting to spread high fan-out operations across tasks.

Adaptive query execution (AQE) sizes partitions by input, not output. It does not split a small
partition that is about to fan out, and may coalesce several such partitions into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join
from tillroll.scratch import materialize

ROWS_PER_TASK = 500_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Hash partition by `keys` with an explicit partition count to prevent AQE coalescing.

    Uses `spark.sql.shuffle.partitions`, or more partitions if the estimated `row_count` would
    otherwise exceed `ROWS_PER_TASK` per partition.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, row_count // ROWS_PER_TASK + 1), *keys
    )


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int = 256
) -> DataFrame:
    """Inner join on `keys`, using salting to handle keys that are skewed on both sides.

    A skewed key's rows in `left` are hashed into salt buckets (tiles) of about `rows_per_tile`
    rows, and its rows in `right` are replicated to each bucket. Rows in `left` should be distinct
    so that they spread evenly. Other keys use a single bucket and are not replicated.

    `left` is scanned twice. The tile size does not affect the result.
    """
    skewed_keys = materialize(
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_tile).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_salts = F.coalesce("_tiles", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*left.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted, replicated = (
        lookup_join(side, skewed_keys, keys, "left")
        .withColumn("_tile", salt)
        .drop("_tiles")
        for side, salt in ((left, row_salt), (right, all_salts))
    )
    join_keys = [*keys, "_tile"]
    return (
        repartition_by_keys(salted, join_keys)
        .join(repartition_by_keys(replicated, join_keys), join_keys)
        .drop("_tile")
    )
