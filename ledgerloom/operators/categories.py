"""Build the day-by-category matrix used for correlation and clustering.

Categories are free text, so their cardinality per ledger is unbounded. The matrix is therefore
stored as one sparse row per category, and category names are sorted across range partitions rather
than in one task per ledger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import TOTAL_TYPE, cents, total_or_zero
from ledgerloom.functions.statistics import array_sum
from ledgerloom.operators.skew import (
    sort_into_range_partitions,
    exclusive_running_total,
)
from ledgerloom.settings import DEFAULTS, Settings


def _is_frequent(settings: Settings) -> Column:
    return F.col("txn_count") >= settings.min_category_count


def category_support(
    habitual_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count habitual expenses per category and flag the categories frequent enough to analyze."""
    return (
        habitual_df.groupBy("ledger_id", "category")
        .agg(F.count("*").alias("txn_count"), F.count("day").alias("dated_count"))
        .withColumn("is_frequent", _is_frequent(settings))
    )


def aggregate_category_days(habitual_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Aggregate `amount`, `txn_count` and `dated_count` by ledger, category and day (even if null).

    `partition_cols` are extra grouping columns, derived from these three keys, that avoid a shuffle.
    """
    return habitual_df.groupBy("ledger_id", *partition_cols, "category", "day").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        F.count("*").alias("txn_count"),
        F.count("day").alias("dated_count"),
    )


def build_category_histories(
    category_days_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date range of each category with a dated expense and, if frequent, its `spends`.

    The result is stored by `sort_into_range_partitions`, so each ledger's frequent categories are
    contiguous and sorted by name.
    """
    spend = F.when(F.col("day").isNotNull(), F.struct("day", "amount"))
    histories_df = (
        category_days_df.groupBy("ledger_id", "category")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.min("day").alias("first_spend"),
            F.max("day").alias("last_spend"),
            F.collect_list(spend).alias("spends"),
        )
        .filter(F.col("first_spend").isNotNull())
        .withColumn("is_frequent", _is_frequent(settings))
        .withColumn("spends", F.when(F.col("is_frequent"), F.sort_array("spends")))
    )
    return sort_into_range_partitions(histories_df, "is_frequent", "category")


def build_category_matrix(
    histories_df: DataFrame, all_habitual_days: bool = False
) -> DataFrame:
    """Align each ledger's frequent categories on a shared date range, one sparse row per category.

    The range has `day_count` days starting at `first_day`. It covers the expenses of the frequent
    categories, or of all categories if `all_habitual_days` is set. `offsets` holds the sorted day
    offsets on which the category has expenses and `amounts` the daily totals; all other days are 0.
    `category_no` is the 1-based index, by name, among the ledger's `category_count` categories.
    """
    is_frequent = F.col("is_frequent")
    keys = ["ledger_id", "slice"]
    frequent_df = histories_df.filter(is_frequent)
    window = Window.partitionBy("ledger_id").orderBy("slice")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_day = F.min("first_spend").over(window)
    last_day = F.max("last_spend").over(window)
    partition_stats_df = (
        (histories_df if all_habitual_days else frequent_df)
        .groupBy(keys)
        .agg(
            F.count_if(is_frequent).alias("size"),
            F.min(F.when(is_frequent, F.col("place"))).alias("first_place"),
            F.min("first_spend").alias("first_spend"),
            F.max("last_spend").alias("last_spend"),
        )
        .select(
            *keys,
            (
                exclusive_running_total("size", ["ledger_id"], "slice")
                - F.col("first_place")
            ).alias("shift"),
            F.sum("size").over(window).alias("category_count"),
            first_day.alias("first_day"),
            (F.datediff(last_day, first_day) + 1).alias("day_count"),
        )
    )
    return frequent_df.join(partition_stats_df, keys).select(
        "ledger_id",
        "category",
        (F.col("place") + F.col("shift") + 1).cast("int").alias("category_no"),
        "category_count",
        "first_day",
        "day_count",
        F.transform("spends.day", lambda day: F.datediff(day, "first_day")).alias(
            "offsets"
        ),
        F.col("spends.amount").alias("amounts"),
    )


def with_scalers(matrix_df: DataFrame) -> DataFrame:
    """Add each category's `mean` and population standard deviation (`scale`) over all days.

    Categories flagged `is_constant` get a scale of 1. `cents` holds `amounts` in cents, as doubles.
    """
    values = F.col("cents")
    mean = F.col("mean_cents")
    day_count = F.col("day_count")
    zero_days = day_count - F.size(values)
    sum_squares = array_sum(F.transform(values, lambda value: F.pow(value - mean, 2)))
    stddev = F.sqrt((sum_squares + zero_days * mean * mean) / day_count)
    all_equal = F.array_min(values) == F.array_max(values)
    is_constant = all_equal & ((zero_days == 0) | (values[0] == 0))
    return (
        matrix_df.withColumn("cents", F.transform("amounts", cents))
        .withColumn("mean_cents", array_sum(values) / day_count)
        .withColumns(
            {
                "mean": mean / 100,
                "scale": F.when(is_constant, 1.0).otherwise(stddev / 100),
                "is_constant": is_constant,
            }
        )
        .drop("mean_cents")
    )


def explode_matrix(matrix_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Densify the matrix to one row per ledger, day and category, with `amount` and `extra_cols`."""
    position = F.col("position")
    offsets = F.col("offsets")
    # Each expense day expands to itself and the empty days after it; the first range starts at day 0.
    day_range = F.sequence(
        F.when(position == 0, 0).otherwise(F.col("offset")),
        F.coalesce(F.get(offsets, position + 1), F.col("day_count")) - 1,
    )
    amount = F.when(F.col("day_offset") == F.col("offset"), F.col("amounts")[position])
    return (
        matrix_df.select("*", F.posexplode(offsets).alias("position", "offset"))
        .withColumn("day_offset", F.explode(day_range))
        .select(
            "ledger_id",
            F.date_add("first_day", F.col("day_offset")).alias("day"),
            "category",
            *extra_cols,
            total_or_zero(amount).alias("amount"),
        )
    )


def standardize_cells(matrix_df: DataFrame) -> DataFrame:
    """Return the z-score `z` of every matrix cell, standardized per category."""
    z = (F.col("amount").cast("double") - F.col("mean")) / F.col("scale")
    return (
        explode_matrix(with_scalers(matrix_df), "mean", "scale")
        .withColumn("z", z)
        .drop("amount")
    )
