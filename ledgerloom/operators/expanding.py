"""Expanding-window quantiles over a daily series, excluding the current day."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import cents
from ledgerloom.kernels.arrays import flatten, unflatten
from ledgerloom.kernels.running_quantile import expanding_quantiles
from ledgerloom.operators.series import collect_days
from ledgerloom.settings import DEFAULTS, Settings


def expanding_baseline(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each day's baseline quantile over all `history_days` preceding days.

    The baseline is null when there are fewer than `settings.baseline_min_days` preceding days.

    An expanding `percentile` window would re-sort the history for every day. A single pass over
    each series with two heaps takes O(n log n) instead.
    """
    quantile_level = settings.baseline_quantile

    @F.arrow_udf("array<double>")
    def running_quantile(series: pa.Array) -> pa.Array:
        values, lengths = flatten(series)
        return unflatten(expanding_quantiles(values, lengths, quantile_level), lengths)

    history_days = F.col("history_days")
    return (
        collect_days(daily, cents(F.col("amount")).alias("cents"))
        .select(
            "ledger_id",
            F.col("days")[0]["day"].alias("first_day"),
            running_quantile("days.cents").alias("quantiles"),
        )
        .select(
            "ledger_id",
            "first_day",
            F.posexplode("quantiles").alias("history_days", "cents"),
        )
        .select(
            "ledger_id",
            F.date_add("first_day", history_days).alias("day"),
            history_days,
            F.when(
                history_days >= settings.baseline_min_days, F.col("cents") / 100
            ).alias("expanding_baseline"),
        )
    )
