"""Queries for the frequency and size of large expenses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.event_backtest import backtest_events
from ledgerloom.queries.inputs import analysis


def event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's monthly rate of large expenses."""
    return analysis(spark, folder).event_rates


def tail_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a generalized Pareto distribution to the threshold exceedances of large expenses."""
    return analysis(spark, folder).tails


def expected_event_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected size of each ledger's next large expense."""
    return analysis(spark, folder, keep=["thresholds"]).event_sizes


def large_event_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's actual large expenses with the forecast based on prior months."""
    return backtest_events(analysis(spark, folder).expenses)
