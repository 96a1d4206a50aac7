"""The input folder of a batch load: `customers.csv`, `products.csv` and `transactions.csv`.

Each of the three is a CSV file with a header, or a folder of such files with the same header. Files
of any size are read by the one grammar of `functions.csv_text`.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import cells, csv_text
from tillroll.operators.frames import with_columns_evaluated_once
from tillroll.schemas import ID_COLUMNS, INPUT_COLUMNS, input_file_name
from tillroll.sources.csv_lines import read_records, read_unnumbered_records
from tillroll.sources.files import Folder

# The header must end within this many bytes of the start of the file.
_MAX_HEADER_BYTES = 1 << 16


class _FileHead(NamedTuple):
    record: str
    header: list[str]
    usual_ending: str


class InputError(ValueError):
    """Raised when an input is missing, empty or truncated, or lacks a required column."""


class CsvInputReader:
    """Reads the three inputs by column name, with ids as integers and other fields as strings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._beginnings: dict[str, _FileHead] = {}

    def check(self) -> None:
        """Validate the inputs and raise an `InputError` listing any that cannot be loaded."""
        errors = [error for table in INPUT_COLUMNS if (error := self._problem(table))]
        if errors:
            raise InputError("; ".join(errors))

    def read(self, table: str) -> DataFrame:
        """Read a raw table, keeping extra columns and padding short records with nulls.

        Transactions get a `line_no` in file order unless the input has that column. A file that
        ends inside a quoted field raises `InputError`. The Spark job fails at execution time on a
        part file with a mismatched header, or on a record with more fields than the header, since
        its fields cannot be mapped to columns.
        """
        first_record, header, line_sep = self._beginning(table)
        names = _deduplicate_column_names(header)
        path = self._path(table)
        needs_line_no = table == "transactions" and "line_no" not in names
        try:
            if needs_line_no:
                records = read_records(self._spark, path, line_sep)
            else:
                records = read_unnumbered_records(
                    self._spark, path, first_record, line_sep
                )
        except EOFError as error:
            raise InputError(str(error)) from error
        parsed = with_columns_evaluated_once(
            records, {"fields": csv_text.split_fields(F.col("record"))}
        )
        columns = [
            F.expr(f"nullif(get(fields, {i}), '')").alias(n)
            for i, n in enumerate(names)
        ]
        casts = {
            name: cells.parse_integer(name) for name in names if name in ID_COLUMNS
        }
        if table == "transactions" and "line_no" in names:
            line_no_error = F.raise_error(f"A record of {path} has no line_no")
            casts["line_no"] = F.coalesce(cells.parse_integer("line_no"), line_no_error)
        elif needs_line_no:
            columns.insert(0, F.col("line_no"))
        return with_columns_evaluated_once(
            parsed.filter(self._holds_data(table)).select(columns), casts
        )

    def _path(self, table: str) -> str:
        return self._folder.path_of(input_file_name(table))

    def _beginning(self, table: str) -> _FileHead:
        if table not in self._beginnings:
            text = self._first_text(table)
            record = csv_text.extract_first_record(F.col("text"))
            text_df = self._spark.sql(
                "SELECT * FROM VALUES (:text) AS file(text)", {"text": text}
            )
            raw_header, header = text_df.select(
                record, csv_text.split_fields(record)
            ).first()
            line_sep = max("\n\r", key=text.count)
            self._beginnings[table] = _FileHead(
                raw_header or "", header or [], line_sep
            )
        return self._beginnings[table]

    def _first_text(self, table: str) -> str:
        """Return the leading text of the input's first non-blank file."""
        files = self._spark.read.text(
            self._path(table), recursiveFileLookup=True
        ).inputFiles()
        for file in sorted(map(unquote, files)):
            text = Folder(self._spark, file).read_beginning("", _MAX_HEADER_BYTES)
            if text.strip("\N{BYTE ORDER MARK} \t\r\n"):
                return text
        return ""

    def _problem(self, table: str) -> str | None:
        if not self._folder.exists(input_file_name(table)):
            return f"{self._path(table)} is absent"
        header = self._beginning(table).header
        if not header:
            return f"{self._path(table)} is empty"
        missing = [name for name in INPUT_COLUMNS[table] if name not in header]
        return f"{self._path(table)} lacks {', '.join(missing)}" if missing else None

    def _holds_data(self, table: str) -> Column:
        """Build a filter that drops headers and raises on a header mismatch or excess fields."""
        header = self._beginning(table).header
        path = self._path(table)

        def build_error(message: str) -> Column:
            return F.raise_error(F.concat(F.lit(f"{message} in {path}: "), "record"))

        is_header = F.col("is_header")
        fields = F.col("fields")
        return (
            F.when(is_header & (fields != F.lit(header)), build_error("Another header"))
            .when(F.size(fields) > len(header), build_error("Malformed record"))
            .otherwise(~is_header)
        )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Suffix empty names and case-insensitive repeats with their 1-based position."""
    names: list[str] = []
    for position, name in enumerate(header, start=1):
        needs_suffix = not name or name.lower() in map(str.lower, names)
        names.append(f"{name}_{position}" if needs_suffix else name)
    return names
