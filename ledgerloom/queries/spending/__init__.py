"""Queries for the large-event threshold and the daily series of habitual spending below it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning, parameters, spending
from ledgerloom.queries.inputs import analysis
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import SYNCED_LEDGER_ROWS


def event_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 95th percentile of discretionary expenses per ledger."""
    thresholds = analysis(spark, folder).thresholds
    return thresholds.select(
        "ledger_id", "expense_count", F.col("threshold").cast("double")
    )


def approx_event_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the threshold with a quantile sketch and count the expenses above it exactly."""
    pipeline = analysis(spark, folder)
    # Sketch results depend on merge order, so materialize the estimates before counting with them.
    estimates = materialize(spending.approximate_thresholds(pipeline.expenses))
    return spending.count_events(
        pipeline.expenses, estimates, blocks_of=pipeline.transactions
    )


def threshold_smoothing_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay monthly calibrations and return the raw and smoothed threshold for each month."""
    synced_df = SYNCED_LEDGER_ROWS.read(spark, folder)
    expenses = spending.discretionary_expenses(
        cleaning.parse_rows(synced_df, "synced_at")
    )
    return parameters.replay_thresholds(
        expenses, synced_df.agg(F.max("synced_at")).scalar()
    )


def spend_split(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each discretionary expense as a large event or habitual spending."""
    threshold = F.col("threshold").cast("double")
    classified_df = analysis(spark, folder).split("row_no", "day", "category")
    return classified_df.select(
        "ledger_id", "row_no", "day", "category", "amount", threshold, "is_large"
    )


def daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's habitual spending for every day in its date range."""
    return analysis(spark, folder).daily
