"""Queries that parse and validate manually entered transaction sheets."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import cleaning
from ledgerloom.plans import ingest
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.tables import LEDGER_ROWS


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's currency string into an amount, defaulting to 0 if it is unparseable."""
    parsed_df = cleaning.clean_amounts(LEDGER_ROWS.read(spark, folder))
    return parsed_df.select("ledger_id", "row_no", "amount", "is_readable")


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's date into a local timestamp and day, both null if it is unparseable."""
    parsed_df = cleaning.clean_dates(LEDGER_ROWS.read(spark, folder))
    return parsed_df.select("ledger_id", "row_no", "ts", "day")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed transactions used by all analyses, one per sheet row."""
    return cleaning.clean_transactions(LEDGER_ROWS.read(spark, folder))


def sheet_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the fetched worksheets' transactions, quarantining sheets with an invalid header."""
    return ingest.import_sheets(spark, folder, new_scratch_path(spark, "import"))


def unreadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with an unparseable amount or date, along with the failure reason."""
    return cleaning.unreadable_rows(LEDGER_ROWS.read(spark, folder))


def ledger_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ledger's duplicate rows and the rows cleaning zeroes, leaves undated or ignores."""
    return ingest.audit_quality(spark, folder, new_scratch_path(spark, "quality"))
