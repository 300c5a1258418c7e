"""Trend and weekly seasonality of daily spending.

Spending is decomposed as ln(1 + amount), which dampens spikes in a series with many zero days.
The trend back-transforms to an amount, and the seasonal component to a ratio between weekdays.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.kernels import stl
from ledgerloom.kernels.arrays import flatten, unflatten
from ledgerloom.operators.series import collect_days

MIN_DAYS = 2 * stl.PERIOD

# Drift compares the last day with the 30th from the end.
DRIFT_DAYS = 29


def decompose(daily: DataFrame) -> DataFrame:
    """Decompose ln(1 + amount) into `trend`, `seasonal` and `remainder` using robust STL.

    The components are null for a ledger with under two weeks of data or any daily amount <= -1.
    `day_idx` counts days since the ledger's first day, and `days_left` days until its last.
    """

    @F.arrow_udf("trend array<double>, seasonal array<double>")
    def fit_stl(series: pa.Array) -> pa.Array:
        values, lengths = flatten(series)
        components = [
            unflatten(component, lengths)
            for component in stl.decompose(values, lengths)
        ]
        return pa.StructArray.from_arrays(components, ["trend", "seasonal"])

    log_amounts = F.col("days.log_amount")
    can_fit = (F.size("days") >= MIN_DAYS) & (F.array_min("days.amount") > -1)
    day = F.col("entry.days")
    trend = F.col("entry.trend")
    seasonal = F.col("entry.seasonal")
    return (
        collect_days(daily, "amount", F.log1p("amount").alias("log_amount"))
        .withColumn("fit", fit_stl(F.when(can_fit, log_amounts).otherwise(F.array())))
        .select("ledger_id", "days", "fit.*", F.size("days").alias("day_count"))
        .select(
            "ledger_id",
            "day_count",
            F.posexplode(F.arrays_zip("days", "trend", "seasonal")).alias(
                "day_idx", "entry"
            ),
        )
        .select(
            "ledger_id",
            day["day"].alias("day"),
            "day_idx",
            (F.col("day_count") - 1 - F.col("day_idx")).alias("days_left"),
            day["amount"].alias("amount"),
            trend.alias("trend"),
            seasonal.alias("seasonal"),
            (day["log_amount"] - trend - seasonal).alias("remainder"),
        )
    )


def trend_series(components: DataFrame) -> DataFrame:
    """Return each day's spending with its trend, back-transformed to an amount."""
    return components.select(
        "ledger_id", "day", "amount", F.expm1("trend").alias("trend_amount")
    )


def trend_drift(components: DataFrame) -> DataFrame:
    """Compute each ledger's current daily spending `level` and its `drift` over the last month."""
    level = F.expm1(F.max_by("trend", "day"))
    return (
        components.filter(F.col("days_left") <= DRIFT_DAYS)
        .groupBy("ledger_id")
        .agg(
            F.max("day").alias("last_day"),
            (F.max("day_idx") + 1).cast("bigint").alias("day_count"),
            level.alias("level"),
            (level - F.expm1(F.min_by("trend", "day"))).alias("drift"),
        )
    )


def weekday_effect(components: DataFrame) -> DataFrame:
    """Compute the mean seasonal component per weekday and the highest-to-lowest `fold_change`.

    Weekday means are compared because the extremes of single days would mostly measure noise.
    """
    window = Window.partitionBy("ledger_id")
    seasonal_range = F.max("mean_seasonal").over(window) - F.min("mean_seasonal").over(
        window
    )
    return (
        components.filter(F.col("seasonal").isNotNull())
        .groupBy("ledger_id", F.weekday("day").alias("day_of_week"))
        .agg(F.count("*").alias("day_count"), F.avg("seasonal").alias("mean_seasonal"))
        .withColumn("fold_change", F.exp(seasonal_range))
    )
