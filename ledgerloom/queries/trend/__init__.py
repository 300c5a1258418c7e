"""Queries for the trend and weekly seasonality of habitual spending."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import trend
from ledgerloom.queries.inputs import analysis


def trend_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose daily ln(1 + spending) into trend, weekly seasonal and residual components."""
    return analysis(spark, folder).components.drop("day_idx", "days_left")


def trend_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's base level of daily spending and its change over the last month."""
    return trend.trend_drift(analysis(spark, folder).components)


def weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weekday's typical effect and the ratio of the highest to the lowest."""
    return trend.weekday_effect(analysis(spark, folder).components)


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily spending and its trend in currency units for the trend chart."""
    return trend.trend_series(analysis(spark, folder).components)
