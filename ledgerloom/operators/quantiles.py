"""Exact quantiles for groups of any size, using two-pass histogram selection.

Spark's `percentile` keeps every distinct value of a group in one buffer. Here a histogram over
magnitude bands first locates the one or two bands containing the target rank, and only the distinct
amounts in those bands are sorted. Both passes are bounded by the value range, not by the row count.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import magnitude_band, exclusive_running_total


def row_weight(df: DataFrame) -> Column:
    """Return the number of expenses per row: `n` if the input is pre-aggregated, otherwise 1."""
    return F.col("n") if "n" in df.columns else F.lit(1)


def count_amounts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (`n`) of each `amount` per key and add its magnitude `band`."""
    counts = df.groupBy(*keys, "amount").agg(F.sum(row_weight(df)).alias("n"))
    return counts.withColumn("band", magnitude_band(F.col("amount")))


def _contains_quantile_rank(start_rank: Column, size: Column) -> Column:
    """Check whether the `size` ranks starting at `start_rank` include `lower_rank` or `upper_rank`."""
    return (start_rank <= F.col("upper_rank")) & (
        start_rank + size > F.col("lower_rank")
    )


def find_quantile_bands(
    counts: DataFrame, keys: Sequence[str], probability: Decimal
) -> DataFrame:
    """Find the one or two bands per key that contain the quantile, given the amount counts.

    `offset` is the number of values in lower bands, and `value_count` the total across all bands.
    The quantile lies a `fraction` of the way from zero-based rank `lower_rank` to `upper_rank`.
    """
    numerator, denominator = probability.as_integer_ratio()
    rank_numerator = (F.col("value_count") - 1) * numerator
    lower_rank = F.call_function("div", rank_numerator, F.lit(denominator))
    remainder = (rank_numerator % denominator).cast("int")
    group_window = Window.partitionBy(*keys).orderBy("band")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counts.groupBy(*keys, "band")
        .agg(F.sum("n").alias("band_size"), F.max("amount").alias("max_amount"))
        .withColumns(
            {
                "offset": exclusive_running_total("band_size", keys, "band"),
                "value_count": F.sum("band_size").over(group_window),
                "max_amount": F.max("max_amount").over(group_window),
            }
        )
        .withColumns(
            {
                "lower_rank": lower_rank,
                "upper_rank": lower_rank + F.least(remainder, F.lit(1)),
                "fraction": remainder * F.lit(Decimal(1) / denominator),
            }
        )
        .filter(_contains_quantile_rank(F.col("offset"), F.col("band_size")))
    )


def interpolate_quantile(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolate the quantile per key from the amount counts joined to `find_quantile_bands` output.

    Returns `value_count`, the exact decimal `quantile`, the largest amount that does not exceed it
    (`floor_amount`), `max_amount`, and the number of values above the quantile (`count_above`).
    """
    start_rank = F.col("offset") + exclusive_running_total(
        "n", [*keys, "band"], "amount"
    )
    lower, upper = F.min("amount"), F.max("amount")
    return (
        candidates.withColumn("first", start_rank)
        .filter(_contains_quantile_rank(F.col("first"), F.col("n")))
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            (lower + (upper - lower) * F.max("fraction")).alias("quantile"),
            lower.alias("floor_amount"),
            F.max("max_amount").alias("max_amount"),
            (F.max("value_count") - F.min(F.col("first") + F.col("n"))).alias(
                "count_above"
            ),
        )
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], probability: Decimal
) -> DataFrame:
    """Compute the linearly interpolated quantile of `amount` per key; see `interpolate_quantile`."""
    counts = count_amounts(df, keys)
    bands = find_quantile_bands(counts, keys, probability)
    return interpolate_quantile(counts.join(bands, [*keys, "band"]), keys)
