"""Read CSV records in file order, including multiline records that cross input splits.

Whether a line ends inside quotes depends on whether it starts inside them, so both cases are
evaluated. If they give the same result, the line resets the quote state to a known value
(`settles`). Any other line either preserves or toggles the state, so it is enough to count toggles
since the last reset. Each split is aggregated to one summary row this way, and scanning the
summaries in order gives the initial quote state of every split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import csv_text
from tillroll.operators.frames import MAX_BROADCAST_KEYS, union_all
from tillroll.operators.sieve import split_by_candidate_keys
from tillroll.scratch import materialize

_RECORD_COLUMNS = ("line_no", "is_header", "text")


def read_records(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Recursively read the files at `path` as (`line_no`, `is_header`, `record`) rows.

    `line_no` is unique and increases across files in path order. Lines are materialized once so
    that numbering is stable across task retries. Only splits with multiline records are shuffled,
    and little of their text beyond those records. Raises `EOFError` if a file ends inside a quoted
    field or all files are empty.

    Args:
        line_sep: Line separator (LF or CR) used to split the files. Does not affect the records.
    """
    lines = materialize(_read_lines(spark, path, line_sep), compact=True)
    splits = list(_placed(_summarize_splits(lines).collect()))
    if not splits:
        raise EOFError(f"{path} is empty")

    def get_numbered_lines(selected_splits: list[dict]) -> DataFrame:
        offsets = spark.createDataFrame(pa.Table.from_pylist(selected_splits))
        offsets = (
            F.broadcast(offsets)
            if len(selected_splits) <= MAX_BROADCAST_KEYS
            else offsets
        )
        numbered = lines.join(offsets, "split").withColumn(
            "line_no", F.expr("row + row_to_line")
        )
        return numbered.withColumn("is_header", F.expr("line_no = header_line"))

    parts = []
    if single_line_splits := [split for split in splits if not split["has_fragments"]]:
        parts.append(get_numbered_lines(single_line_splits))
    if multiline_splits := [split for split in splits if split["has_fragments"]]:
        numbered = get_numbered_lines(multiline_splits)
        is_fragment = F.expr("begins_inside OR ends_inside")
        states = _with_quote_states(numbered).filter(is_fragment)
        states = materialize(states.select("line_no", "begins_inside", "ends_inside"))
        candidates, complete_lines = split_by_candidate_keys(
            numbered, states.select("line_no")
        )
        flagged = candidates.join(states, "line_no", "left").fillna(
            False, states.columns[1:]
        )
        merged_per_split = _merge_fragments(flagged.filter(is_fragment), "split")
        # Only the first and the last record of a split can still be incomplete.
        scoped = merged_per_split.withColumn(
            "complete", F.when(~is_fragment, F.col("line_no"))
        )
        parts += [
            complete_lines,
            flagged.filter(~is_fragment),
            _merge_fragments(scoped, "complete"),
        ]
    return (
        union_all(part.select(*_RECORD_COLUMNS) for part in parts)
        .filter(_is_non_blank("text"))
        .select("line_no", "is_header", _strip_line_ending("text").alias("record"))
    )


def read_unnumbered_records(
    spark: SparkSession, path: str, header: str, line_sep: str = "\n"
) -> DataFrame:
    """Read records without `line_no`, which usually avoids materializing the lines.

    Files are scanned directly if there are no multiline records and each file starts with `header`
    and never repeats it, since parsing is then independent of split boundaries. Otherwise this
    falls back to `read_records`.
    """
    records = (
        _read_lines(spark, path, line_sep)
        .filter("is_filled")
        .withColumn("record", _strip_line_ending("text"))
        .withColumn("is_header", F.col("record") == header)
    )
    file_checks = (
        records.groupBy(F.xxhash64("file").alias("file"), "start")
        .agg(
            F.bool_or("opens").alias("opens"),
            F.count_if("is_header").alias("headers"),
            F.min_by("is_header", "row").alias("headed"),
        )
        .groupBy("file")
        .agg(
            F.expr(
                "min_by(headed, start) AND sum(headers) = 1 AND NOT bool_or(opens) AS plain"
            )
        )
    )
    if not file_checks.agg(F.bool_and("plain")).first()[0]:
        records = read_records(spark, path, line_sep)
    return records.select("is_header", "record")


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read lines with their endings, and add the quote state flags `opens` and `settles`."""
    chunks = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    chunk = F.concat("value", F.lit(line_sep))
    text = F.col("text")
    has_mixed_endings = F.col("value").contains("\r" if line_sep == "\n" else "\n")
    lines = F.when(
        has_mixed_endings, F.regexp_extract_all(chunk, F.lit(r"[^\r\n]*+[\r\n]++"), 0)
    )
    opens_quote = text.contains('"') & csv_text.has_unclosed_quote(
        F.concat(F.lit(","), text)
    )
    quote_stays_open = csv_text.has_unclosed_quote(F.concat(F.lit('"'), text))
    return chunks.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.explode_outer(F.coalesce(lines, F.array(chunk))).alias("text"),
    ).withColumns(
        {
            "split": F.xxhash64("file", "start"),
            "row": F.monotonically_increasing_id(),
            "is_filled": _is_non_blank("text"),
            "opens": opens_quote,
            "settles": text.contains('"') & (opens_quote == quote_stays_open),
        }
    )


def _is_non_blank(column: str) -> Column:
    return F.col(column).rlike(r"[^ \t\r\n]")


def _strip_line_ending(column: str) -> Column:
    return F.rtrim(column, F.lit("\r\n"))


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split. Safe to collect: scan planning already held all splits in memory."""
    toggle_count_sql = """size(filter(
        collect_list(if(opens, row, NULL)), turn -> turn >= max(if(settles, row, -1))
    ))"""
    return lines.groupBy("file", "start", "split").agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("lines"),
        F.expr("min(if(is_filled, row, NULL)) AS first_filled_row"),
        F.bool_or("opens").alias("opens"),
        F.bool_or("settles").alias("settles"),
        F.expr(f"{toggle_count_sql} % 2 = 1 AS turns"),
    )


def _placed(summaries: list[Row]) -> Iterator[dict]:
    """Yield each split's line number offset, header line and initial quote state."""
    next_line = 1
    sorted_splits = sorted(
        summaries, key=lambda split: (unquote(split.file), split.start)
    )
    for file, splits in groupby(sorted_splits, lambda split: split.file):
        in_quotes, header_line = False, 0
        for split in splits:
            line_offset = next_line - split.first_row
            if not header_line and split.first_filled_row is not None:
                header_line = split.first_filled_row + line_offset
            yield {
                "split": split.split,
                "row_to_line": line_offset,
                "header_line": header_line,
                "entered_inside": in_quotes,
                "has_fragments": in_quotes or split.opens,
            }
            in_quotes = (in_quotes and not split.settles) != split.turns
            next_line += split.lines
        if in_quotes:
            raise EOFError(f"{unquote(file)} ends inside a quoted field")


def _with_quote_states(lines: DataFrame) -> DataFrame:
    split_window = Window.partitionBy("split").orderBy("line_no")
    toggles_at_reset = F.last(
        F.expr("if(settles, turns - int(opens), NULL)"), ignorenulls=True
    )
    toggles_since_reset = F.col("turns") - F.coalesce(
        "settled", F.expr("-int(entered_inside)")
    )
    previous_state = F.lag("ends_inside").over(split_window)
    return (
        lines.withColumn("turns", F.count_if("opens").over(split_window))
        .withColumn("settled", toggles_at_reset.over(split_window))
        .withColumn("ends_inside", toggles_since_reset % 2 == 1)
        .withColumn("begins_inside", F.coalesce(previous_state, "entered_inside"))
    )


def _merge_fragments(fragments: DataFrame, group_key: str) -> DataFrame:
    """Concatenate consecutive fragments of the same record within each `group_key` group."""
    start_line = F.max(F.expr("if(begins_inside, NULL, line_no)"))
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    return (
        fragments.withColumn(
            "opening", start_line.over(Window.partitionBy(group_key).orderBy("line_no"))
        )
        .groupBy(group_key, "opening")
        .agg(
            F.min("line_no").alias("line_no"),
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_texts, "").alias("text"),
            F.bool_and("begins_inside").alias("begins_inside"),
            F.bool_and("ends_inside").alias("ends_inside"),
        )
    )
