"""Reader for CSV exports of the transaction sheets: UTF-8, one header line, RFC 4180 quoting."""

import csv
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.tables import InputError
from ledgerloom.vocabulary import SHEET_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps each required CSV header name to its column in `ledger_rows`.
EXPORT_COLUMNS = {"ledger_id": "ledger_id", "row_no": "row_no", **SHEET_COLUMNS}

_FILE_PATH_COLUMN = "_metadata.file_path"

# Use one partition per file and single-row Arrow batches, so the first batch is the header line.
_HEADER_SCAN_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": str(2**40),
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `header` of each `file`. Executors stop reading a file after its first line."""
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    for option, value in _HEADER_SCAN_OPTIONS.items():
        scan_session.conf.set(option, value)
    lines = (
        scan_session.read.text(folder, lineSep="\n")
        .select(_FILE_PATH_COLUMN, "value")
        .toDF("file", "header")
    )
    path = new_scratch_path(spark, "headers")
    lines.mapInArrow(lambda batches: islice(batches, 1), lines.schema).write.parquet(
        path
    )
    return spark.read.schema(lines.schema).parquet(path)


def _map_header_columns(header: str, example_file: str) -> dict[str, Column]:
    """Validate a header and map each output column to its positional `cell_<n>` column."""
    header_names = next(csv.reader([header.removesuffix("\r").replace("\r", " ")]), [])
    invalid_columns = [name for name in EXPORT_COLUMNS if header_names.count(name) != 1]
    if invalid_columns:
        raise InputError(
            f"{example_file} needs exactly one column each for {', '.join(invalid_columns)}"
        )
    if "\r" in header[:-1]:
        raise InputError(f"{example_file} must end its lines with LF or CRLF")
    cells = [F.col(f"cell_{position}") for position in range(len(header_names))]
    if header.endswith("\r"):
        cells[-1] = F.regexp_replace(cells[-1], r"\r\z", "")
    return {
        column: cells[header_names.index(name)]
        for name, column in EXPORT_COLUMNS.items()
    }


def _parse_required_key(key: str) -> Column:
    error_message = F.concat(F.lit(f"a row has no readable {key} in "), "file")
    return F.coalesce(F.col(key).try_cast("bigint"), F.raise_error(error_message))


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV exports in a directory as `ledger_rows`. Column order may vary between files.

    Headers are validated eagerly, so an invalid one raises `InputError` before any output is
    written. Missing trailing fields are null. A row whose `ledger_id` or `row_no` cannot be parsed
    has no valid key, and fails the read rather than being dropped.

    Lines may end in LF or CRLF. Records are always split on LF, because Spark would otherwise
    normalize line endings inside quoted fields. As a result, a trailing CR is stripped from values
    in the last column of a CRLF file.
    """
    headers = _read_headers(spark, folder)
    example_files = dict(headers.groupBy("header").agg(F.min("file")).collect())
    if not example_files:
        raise InputError(f"there are no CSV exports in {folder}")
    column_mappings = {
        header: _map_header_columns(header, file)
        for header, file in example_files.items()
    }

    max_columns = max(header.count(",") for header in column_mappings) + 1
    reader = spark.read.schema(
        ", ".join(f"cell_{position} string" for position in range(max_columns))
    )
    is_blank = F.col("cell_0").eqNullSafe("\r") & F.col("cell_1").isNull()
    df = (
        reader.options(**CSV_OPTIONS)
        .csv(folder)
        .withColumn("file", F.col(_FILE_PATH_COLUMN))
        .filter(~is_blank)
    )
    if len(column_mappings) == 1:
        df = df.withColumn("header", F.lit(*column_mappings))
    else:
        row_bytes = 32 + F.octet_length("file") + F.octet_length("header")
        df = df.join(broadcast_if_small(headers, row_bytes), "file")

    def resolve_column(column: str) -> Column:
        cases = [
            F.when(F.col("header") == header, mapping[column])
            for header, mapping in column_mappings.items()
        ]
        return F.coalesce(*cases).alias(column)

    key_columns = {name: _parse_required_key(name) for name in ("ledger_id", "row_no")}
    return (
        df.select("file", *map(resolve_column, EXPORT_COLUMNS.values()))
        .withColumns(key_columns)
        .drop("file")
    )
