"""Queries for each ledger's frequent categories and the correlations between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import categories, correlations
from ledgerloom.queries.inputs import analysis

_PAIR_KEYS = ("category_a", "category_b")


def _round_p_value(df: DataFrame) -> DataFrame:
    return df.withColumn("p_value", F.bround("p_value", 6))


def frequent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count habitual expenses per category and flag categories with enough support to analyze."""
    return categories.category_support(
        analysis(spark, folder).habitual("day", "category")
    )


def category_day_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled habitual spending for every combination of day and frequent category."""
    return categories.explode_matrix(analysis(spark, folder).matrix, "category_no")


def category_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the same-day correlation for every pair of frequent categories."""
    return correlations.same_day_correlations(analysis(spark, folder).matrix)


def correlation_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full same-day correlation matrix over the whole daily series, for the heatmap."""
    return analysis(spark, folder).heatmap


def lagged_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations between categories at lags of 1 to 3 days, with their significance."""
    lagged_df = correlations.lagged_links(analysis(spark, folder).matrix)
    return _round_p_value(correlations.with_significance(lagged_df))


def top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's ten strongest same-day correlations."""
    return analysis(spark, folder).top_same_day_links.select(
        "ledger_id", "rank_no", *_PAIR_KEYS, "r"
    )


def top_lagged_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's ten strongest lagged correlations, with their significance."""
    return _round_p_value(analysis(spark, folder).top_lagged_links).select(
        "ledger_id",
        "rank_no",
        *_PAIR_KEYS,
        "lag_days",
        "r",
        "p_value",
        "is_significant"
    )


def correlation_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ledger with its top two same-day correlations and its top lagged one."""
    plan = analysis(spark, folder)
    return correlations.summarize_top_correlations(
        plan.ledgers, plan.top_same_day_links, plan.top_lagged_links
    )
