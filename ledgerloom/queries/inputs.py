"""Shared input helpers for the queries."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import closed_month
from ledgerloom.operators.cleaning import parse_rows
from ledgerloom.operators.monthly import month_transactions
from ledgerloom.plans.analysis import Analysis, SharedAnalysis
from ledgerloom.plans.run import Run
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.tables import LEDGER_ROWS

# Default local run time for queries. The corresponding closed month is June 2025.
AS_OF = datetime(2025, 7, 3, 6, 0)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sheet rows in `folder` and parse them into typed transactions."""
    return parse_rows(LEDGER_ROWS.read(spark, folder))


def analysis(spark: SparkSession, folder: str, keep: Collection[str] = ()) -> Analysis:
    """Create the analysis plan for the transactions in `folder`, using the default settings."""
    return Analysis(transactions(spark, folder), keep=keep)


def shared_analysis(
    spark: SparkSession, folder: str, keep: Collection[str] = ()
) -> SharedAnalysis:
    """Like `analysis`, but uses the pre-aggregated digest, which makes per-category sums cheaper."""
    return SharedAnalysis(transactions(spark, folder), keep=keep)


def create_scratch_run(spark: SparkSession, folder: str, as_of: datetime) -> Run:
    """Create a run that reads the stored sheets in `folder` and writes to a new scratch folder."""
    return Run(spark, folder, new_scratch_path(spark, "run"), as_of)


def read_closed_month_rows(
    spark: SparkSession, folder: str, as_of: datetime
) -> DataFrame:
    """Read the transactions in `folder` for the calendar month before `as_of`."""
    return month_transactions(LEDGER_ROWS.read(spark, folder), closed_month(as_of))
