"""Jobs that ingest manually entered rows and report data quality issues to ledger owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.operators import cleaning, grids
from ledgerloom.session import run_concurrently
from ledgerloom.sources import files, tables
from ledgerloom.sources.csv_exports import read_csv_exports
from ledgerloom.sources.snapshots import write_table


def store_transactions(raw_df: DataFrame, output: str) -> DataFrame:
    """Overwrite the typed transactions table, partitioned by `txn_month`, and return it.

    Runs that read this table skip parsing, and single-month reads benefit from partition pruning.
    """
    typed_df = cleaning.clean_transactions(raw_df).withColumn(
        "txn_month", month_label(F.col("day"))
    )
    return write_table(
        typed_df, tables.TRANSACTIONS.path(output), partition_by="txn_month"
    )


def ingest_rows(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the `ledger_rows` table into the typed transactions table."""
    return store_transactions(tables.LEDGER_ROWS.read(spark, source), output)


def ingest_csv_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate all headers in a folder of CSV exports, then load the typed transactions table."""
    return store_transactions(read_csv_exports(spark, source), output)


def import_sheets(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the fetched worksheets' transactions and quarantine sheets with an invalid header.

    Returns the written `imported_transactions` table. Rejected sheets go to `quarantined_sheets`.
    """
    resolved_df = grids.resolve_sheet_headers(tables.IMPORT_GRIDS.read(spark, source))
    valid_df = grids.extract_valid_transactions(resolved_df)
    quarantined_df = grids.extract_quarantined_rows(resolved_df)
    imported_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                valid_df, files.join_path(output, "imported_transactions")
            ),
            lambda: write_table(
                quarantined_df, files.join_path(output, "quarantined_sheets")
            ),
        ],
    )
    return imported_df


def audit_quality(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the `unreadable_rows` and `quality_report` tables and return the written report."""
    raw_df = tables.LEDGER_ROWS.read(spark, source)
    counts_df = cleaning.quality_report(raw_df)
    unparseable_df = cleaning.unreadable_rows(raw_df)
    report_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(counts_df, files.join_path(output, "quality_report")),
            lambda: write_table(
                unparseable_df, files.join_path(output, "unreadable_rows")
            ),
        ],
    )
    return report_df
