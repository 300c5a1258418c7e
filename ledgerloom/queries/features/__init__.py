"""Queries for the model features and low-spend signals of the daily series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import expanding, features
from ledgerloom.queries.inputs import analysis

_DAY_KEYS = ("ledger_id", "day")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day of week, weekend flag, and days to month end and payday for each day."""
    daily_df = features.with_calendar_features(analysis(spark, folder).daily)
    return daily_df.select(
        *_DAY_KEYS, "day_of_week", "is_weekend", "days_to_month_end", "days_to_payday"
    )


def lag_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily spending with its 1- and 7-day lags and 3- and 7-day rolling means."""
    daily_df = features.with_lag_features(analysis(spark, folder).daily)
    return daily_df.select(
        *_DAY_KEYS, "amount", "lag_1", "lag_7", "rolling_mean_3", "rolling_mean_7"
    )


def weekday_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25th percentile of spending on the same weekday over the previous 12 weeks."""
    daily_df = features.with_baselines(analysis(spark, folder).daily)
    return daily_df.select(
        *_DAY_KEYS, "history_days", F.col("weekday_baseline").alias("weekday_p25")
    )


def expanding_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25th percentile of spending over an expanding window of all preceding days."""
    daily_df = expanding.expanding_baseline(analysis(spark, folder).daily)
    return daily_df.withColumnRenamed("expanding_baseline", "expanding_p25")


def low_spend_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with low spending for their weekday, with the streak length as of the prior day."""
    daily_df = features.with_low_spend_streaks(analysis(spark, folder).daily)
    return daily_df.select(
        *_DAY_KEYS, "amount", "baseline", "is_low_raw", "is_low", "low_spend_streak"
    )


def low_spend_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency of low-spend days and streaks per ledger."""
    return features.low_spend_rates(
        features.with_low_spend_streaks(analysis(spark, folder).daily)
    )


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model input table: daily spending with its nine features."""
    return analysis(spark, folder).model_rows
