"""Parse and validate branch deliveries: folders of small CSV files, loaded as one row per file.

There are too many files to open individually, and each has its own header. All files are parsed and
validated in a single pass, and an invalid file gets an error status instead of raising an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import cells, csv_text
from tillroll.operators.frames import with_columns_evaluated_once
from tillroll.schemas import ID_COLUMNS, INPUT_COLUMNS, input_file_name

REQUIRED_FILES = {
    input_file_name(table): columns for table, columns in INPUT_COLUMNS.items()
}
RECORD_COLUMNS = tuple(
    dict.fromkeys(name for names in INPUT_COLUMNS.values() for name in names)
)

OK = "ok"


def read_delivery_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per file in `<root>/<delivery id>/`. Folders with other names are ignored."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(root))
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        cells.read_id("split_part(path, '/', -2)").alias("delivery_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    ).filter("delivery_id IS NOT NULL")


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `status`, `record_count`, `header` and `records`.

    The status is `empty`, `malformed` (an unclosed quote, or more fields than the header),
    `missing_columns` or `ok`. It is null for files other than the three required ones. Only files
    with status `ok` have records.
    """
    content = F.when(F.col("file_name").isin(*REQUIRED_FILES), F.col("content"))
    parsed = with_columns_evaluated_once(
        files,
        {
            "lines": F.transform(
                csv_text.split_records(content), csv_text.split_fields
            ),
            "cut_off": csv_text.has_unclosed_quote(content),
        },
    ).withColumn("header", F.get("lines", 0))
    required = _required_columns()
    status = (
        F.when(required.isNull(), None)
        .when(F.col("header").isNull(), "empty")
        .when(
            F.expr("cut_off OR exists(lines, line -> size(line) > size(header))"),
            "malformed",
        )
        .when(F.size(F.array_except(required, "header")) > 0, "missing_columns")
        .otherwise(OK)
    )
    return (
        parsed.withColumn("status", status)
        .withColumn(
            "record_count", F.when(F.col("status") == OK, F.expr("size(lines) - 1L"))
        )
        .withColumn("records", F.expr("slice(lines, 2, record_count)"))
        .drop("content", "lines", "cut_off")
    )


def validate_required_files(parsed_files: DataFrame) -> DataFrame:
    """Return the status of each delivery's three required files, with `absent` for missing ones."""
    file_statuses = [
        F.struct(
            F.lit(name).alias("file_name"),
            F.coalesce(_max_for_file(name, "status"), F.lit("absent")).alias("status"),
            _max_for_file(name, "record_count").alias("record_count"),
        )
        for name in REQUIRED_FILES
    ]
    is_ready = F.count_if(F.col("status") == OK) == len(REQUIRED_FILES)
    return (
        parsed_files.groupBy("delivery_id")
        .agg(F.array(*file_statuses).alias("files"), is_ready.alias("delivery_ready"))
        .select("delivery_id", F.inline("files"), "delivery_ready")
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Report the delivery count and schema drift for each header layout of each required file.

    Files with no header, or with an unclosed quote in it, are excluded. Repeats of a column name
    count as extra columns, and `reordered` uses the first occurrence of each required column.
    """
    required_files = files.filter(F.col("file_name").isin(*REQUIRED_FILES))
    header = F.col("header")
    names = F.col("names")
    required = _required_columns()

    def is_extra(name: Column, index: Column) -> Column:
        return ~F.array_contains(required, name) | (
            F.array_position(names, name) <= index
        )

    return (
        with_columns_evaluated_once(
            required_files, {"header": csv_text.extract_first_record(F.col("content"))}
        )
        .filter(~csv_text.has_unclosed_quote(F.concat(F.lit(","), header)))
        .select(
            "file_name", "delivery_id", csv_text.split_fields(header).alias("names")
        )
        .groupBy("file_name", "names")
        .agg(F.count_distinct("delivery_id").alias("deliveries"))
        .select(
            "file_name",
            csv_text.join_fields(names).alias("layout"),
            "deliveries",
            F.array_except(required, names).alias("missing_columns"),
            F.filter(names, is_extra).alias("extra_columns"),
            (
                F.array_intersect(names, required) != F.array_intersect(required, names)
            ).alias("reordered"),
        )
    )


def count_files_per_delivery(parsed_files: DataFrame) -> DataFrame:
    """Count all files, valid and rejected required files, and records for each delivery."""
    return parsed_files.groupBy("delivery_id").agg(
        F.count("*").alias("files_seen"),
        F.count_if(F.col("status") == OK).alias("files_ok"),
        F.count_if(F.col("status") != OK).alias("files_rejected"),
        F.zeroifnull(F.sum("record_count")).alias("records"),
    )


def get_unreadable_files(files: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Return invalid required `files` with their full content and their status as `reason`."""
    reasons = parsed_files.filter(F.col("status") != OK).selectExpr(
        "file_id", "status AS reason"
    )
    return files.join(reasons, "file_id")


def extract_records(parsed_files: DataFrame) -> DataFrame:
    """Explode valid files into one row per record, resolving required columns by header name.

    Records are numbered from 1. Missing values and columns of the other file types are null.
    """
    positions = []
    for column in RECORD_COLUMNS:
        file_names = [
            name for name, columns in REQUIRED_FILES.items() if column in columns
        ]
        position = F.array_position("header", column).cast("int") - 1
        positions.append(
            F.when(F.col("file_name").isin(file_names), position).alias(column)
        )
    records = parsed_files.withColumn("position", F.struct(*positions)).select(
        "delivery_id",
        "file_name",
        "position",
        F.posexplode_outer("records").alias("index", "fields"),
    )
    return records.filter("index IS NOT NULL").select(
        "delivery_id",
        "file_name",
        F.expr("index + 1L AS record_no"),
        *(
            cells.null_if_missing(f"get(fields, position.{column})").alias(column)
            for column in RECORD_COLUMNS
        ),
    )


def select_table_records(records: DataFrame, table: str) -> DataFrame:
    """Select one input table's rows and columns from the output of `extract_records`."""
    return records.filter(_has_file_name(input_file_name(table))).select(
        "delivery_id", "record_no", *INPUT_COLUMNS[table]
    )


def to_raw_table(records: DataFrame, table: str) -> DataFrame:
    """Prepare a table's records for cleaning, with numeric ids and a `line_no` for transactions."""
    id_columns = {
        name: cells.read_id(name) for name in INPUT_COLUMNS[table] if name in ID_COLUMNS
    }
    df = select_table_records(records, table).withColumns(id_columns)
    if table == "transactions":
        return df.withColumnRenamed("record_no", "line_no")
    return df.drop("record_no")


def _required_columns() -> Column:
    """Return the required columns for each row's `file_name`, or null if the file is not required."""
    return F.coalesce(
        *(
            F.when(_has_file_name(name), F.lit(list(columns)))
            for name, columns in REQUIRED_FILES.items()
        )
    )


def _has_file_name(file_name: str) -> Column:
    return F.col("file_name") == file_name


def _max_for_file(file_name: str, column: str) -> Column:
    return F.max(F.when(_has_file_name(file_name), F.col(column)))
