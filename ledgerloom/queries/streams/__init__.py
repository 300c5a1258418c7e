"""Queries that run a streaming job over all available input and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import current_month
from ledgerloom.queries.inputs import AS_OF
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.streaming import live, synced
from ledgerloom.streaming.job import StreamContext


def _create_feed(spark: SparkSession, folder: str) -> StreamContext:
    return StreamContext(spark, folder, new_scratch_path(spark, "stream"))


def stream_ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest synced rows as typed transactions, appending each exactly once."""
    return synced.ingest(_create_feed(spark, folder)).catch_up()


def stream_monthly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Update income, expense and balance per ledger and month as rows are synced."""
    return synced.monthly_balances(_create_feed(spark, folder)).catch_up()


def stream_event_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Track each ledger's large-event threshold with a sketch instead of storing every amount."""
    return synced.event_thresholds(_create_feed(spark, folder)).catch_up()


def stream_low_spend_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Track each ledger's current and longest low-spend streak, including late-arriving rows."""
    return synced.low_spend_streaks(_create_feed(spark, folder)).catch_up()


def stream_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate live entries into habitual and large-event spending per ledger and day."""
    return live.daily_spend(_create_feed(spark, folder)).catch_up()


def stream_large_event_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each live expense above its ledger's stored threshold."""
    return live.large_event_alerts(_create_feed(spark, folder)).catch_up()


def stream_goal_progress(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update goal progress as live entries arrive and flag exceeded limits."""
    return live.goal_progress(
        _create_feed(spark, folder), current_month(as_of)
    ).catch_up()


def stream_day_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each day to its nearest stored cluster, rescoring as live entries arrive."""
    return live.day_patterns(_create_feed(spark, folder)).catch_up()
