"""CSV exports at fixed paths, for consumers that do not use this library."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.csv_text import QUOTE_ESCAPE_OPTIONS
from tillroll.session import splitting_hot_keys
from tillroll.sources.files import Folder, TemporaryFolder

_CSV_OPTIONS = {**QUOTE_ESCAPE_OPTIONS, "header": True, "lineSep": "\n"}
WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An empty field is always null. A sentinel `nullValue` preserves quoted empty strings.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}

_PART_FILE_PATTERN = re.compile(r"part-\d{7}\.csv")


def write_export(df: DataFrame, path: str) -> DataFrame:
    """Export `df` as CSV to the folder `path` and read it back with the same schema.

    Part files are numbered from `part-0000000.csv` in row order, and each has a header. They are
    staged and replace the previous export only once all are written. Nothing is deleted: stale
    part files are truncated to a header, and unrelated files are left untouched.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    staging = TemporaryFolder(spark, path, "_draft")

    def stage_csv(name: str, output_df: DataFrame) -> list[str]:
        with splitting_hot_keys(spark):
            output_df.write.options(**WRITE_OPTIONS).csv(
                staging.path_of(name), compression="none"
            )
        return [
            f"{name}/{part}" for part in staging.names(name) if part.endswith(".csv")
        ]

    try:
        parts = stage_csv("rows", df)
        for index, part in enumerate(parts):
            folder.write_from(f"part-{index:07d}.csv", staging.path_of(part))
        if stale_parts := list(filter(_PART_FILE_PATTERN.fullmatch, folder.names()))[
            len(parts) :
        ]:
            header = staging.read_text(stage_csv("header", df.limit(0))[0])
            for name in stale_parts:
                folder.write_text(name, header)
    finally:
        staging.remove()
    return read_export(spark, path, df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. The result must be consumed before the next export to the same path."""
    return spark.read.options(**_READ_OPTIONS).csv(str(path), schema)
