"""Queries that set, display and track goals for the month of `as_of`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import current_month
from ledgerloom.operators import cleaning, goals, sheets
from ledgerloom.plans.close import renew_goals
from ledgerloom.queries.inputs import (
    AS_OF,
    read_closed_month_rows,
    create_scratch_run,
    transactions,
)
from ledgerloom.queries.monthly import monthly_balance
from ledgerloom.sources import tables


def balance_goal(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each ledger's minimum balance goal: 90% of the closed month's balance, if positive."""
    return goals.balance_goals(monthly_balance(spark, folder, as_of))


def event_count_goal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's limit on large expenses: its stored monthly rate as an integer."""
    return goals.event_count_goals(tables.METRIC_ROWS.read(spark, folder))


def category_goals(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return caps of 90% of last month's spending for goal categories where it reached 1000."""
    return goals.category_goals(read_closed_month_rows(spark, folder, as_of))


def monthly_goals(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the goals table after replacing each active ledger's existing goals with new ones."""
    return renew_goals(create_scratch_run(spark, folder, as_of))


def goal_display_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample the three stored goals to display to each owner."""
    sampled_goals = goals.sample_displayed_goals(tables.GOAL_ROWS.read(spark, folder))
    return sampled_goals.select("ledger_id", "goal_no", "goal_count", "is_displayed")


def _live_measures(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    entries = cleaning.clean_live_entries(tables.LIVE_ENTRIES.read(spark, folder))
    thresholds = sheets.parse_stored_thresholds(tables.PARAM_ROWS.read(spark, folder))
    return goals.goal_measures(entries, thresholds, current_month(as_of))


def goal_progress(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure each stored goal against the live entries booked in the current month or later."""
    stored_goals = tables.GOAL_ROWS.read(spark, folder)
    measures = _live_measures(spark, folder, as_of)
    return goals.goal_progress(stored_goals, measures).drop("is_over_limit")


def goal_board(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the goals set by the monthly close with their description, progress and display flag."""
    new_goals = monthly_goals(spark, folder, as_of).filter(
        F.col("is_displayed").isNotNull()
    )
    display_columns = ("description", "category", "is_displayed")
    return goals.goal_progress(
        new_goals, _live_measures(spark, folder, as_of), keep=display_columns
    )


def goal_attainment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report for each month whether the goals that the rules would have set were met."""
    return goals.attainment_history(transactions(spark, folder))


def monthly_goal_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Replay goal setting for every monthly close, resampling the three displayed goals each time."""
    return goals.replay_monthly_goals(
        transactions(spark, folder), tables.METRIC_ROWS.read(spark, folder)
    )
