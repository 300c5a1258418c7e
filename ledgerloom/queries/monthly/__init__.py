"""Queries for the closed month (the calendar month before `as_of`) and for monthly history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import closed_month
from ledgerloom.operators import monthly
from ledgerloom.plans import history
from ledgerloom.queries.inputs import AS_OF, analysis, read_closed_month_rows
from ledgerloom.sources.scratch import new_scratch_path


def closed_month_transactions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each ledger's transactions in the closed month, regardless of type."""
    return read_closed_month_rows(spark, folder, as_of).drop("day")


def monthly_balance(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the closed month's income, expense and balance for every ledger."""
    ledgers = analysis(spark, folder).ledgers
    return monthly.balances(
        read_closed_month_rows(spark, folder, as_of), ledgers, closed_month(as_of)
    )


def category_ranking(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the closed month's expense categories by descending spend, with their shares."""
    return monthly.category_ranking(read_closed_month_rows(spark, folder, as_of))


def discretionary_ranking(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the closed month's discretionary categories by descending spend."""
    return monthly.discretionary_ranking(read_closed_month_rows(spark, folder, as_of))


def top_categories(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the closed month's top eight expense categories for the bar chart."""
    return monthly.top_categories(read_closed_month_rows(spark, folder, as_of))


def monthly_advice(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate one or two sentences of advice on the closed month's balance and top category."""
    summaries = monthly.summarize_months(
        monthly.monthly_totals(read_closed_month_rows(spark, folder, as_of))
    )
    return monthly.advice(summaries, analysis(spark, folder).ledgers)


def monthly_totals_merge(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load monthly category totals up to the closed month, then merge each later sync month."""
    output_path = new_scratch_path(spark, "totals")
    return history.merge_monthly_totals(spark, folder, output_path, closed_month(as_of))


def monthly_close_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the balance and advice for every ledger and past month."""
    return history.backfill_closes(spark, folder, new_scratch_path(spark, "backfill"))
