"""Monthly rolling-origin backtest of the large-expense model.

The model can only change after a month with expenses, so it is fitted once per such month (the
forecast *origin*) and its forecast is carried forward over the empty months that follow. A mistyped
year therefore costs one extra fit rather than hundreds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numeric import total_or_zero
from ledgerloom.operators import events, quantiles
from ledgerloom.operators.skew import (
    amount_block,
    repartition_by_size,
    join_ledger_facts,
    magnitude_band,
    spread,
)
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.scratch import materialize

_ORIGIN_KEYS = ["ledger_id", "origin"]


def _forecast_origins(counts_df: DataFrame) -> DataFrame:
    """Return all but the last month with expenses, with `next_month` and the time range to date."""
    window = Window.partitionBy("ledger_id").orderBy("origin")
    return (
        counts_df.groupBy("ledger_id", F.col("month").alias("origin"))
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("first_ts", F.min("first_ts").over(window))
        .withColumn("next_month", F.lead("origin").over(window))
        .dropna()
    )


def _thresholds_by_origin(
    counts_df: DataFrame, row_count: int, settings: Settings
) -> DataFrame:
    """Compute the exact `threshold` and `event_count` over the expenses up to each origin.

    Only the histogram of magnitude bands is replicated per origin.
    """
    origins_df = _forecast_origins(counts_df)
    is_history = F.col("month") <= F.col("origin")
    histogram_df = counts_df.groupBy("ledger_id", "month", "band").agg(
        F.sum("n").alias("n"), F.max("amount").alias("amount")
    )
    histogram_df = spread(histogram_df, "ledger_id", row_count=row_count)
    histories_df = histogram_df.join(origins_df, "ledger_id").filter(is_history)
    bands_df = quantiles.find_quantile_bands(
        histories_df, origins_df.columns, settings.event_quantile
    )
    candidates_df = (
        spread(
            counts_df.drop("first_ts", "last_ts"),
            "ledger_id",
            "band",
            row_count=row_count,
        )
        .join(bands_df, ["ledger_id", "band"])
        .filter(is_history)
        .groupBy(*bands_df.columns, "amount")
        .agg(F.sum("n").alias("n"))
    )
    quantiles_df = quantiles.interpolate_quantile(candidates_df, origins_df.columns)
    return quantiles_df.withColumnsRenamed(
        {"quantile": "threshold", "count_above": "event_count"}
    )


def backtest_events(expenses_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return out-of-sample large-expense forecasts and actuals per ledger and month.

    Each forecast uses only earlier months. The output runs from the month after a ledger's first
    dated expense through the month of its last; undated expenses are ignored. `expected_amount` is
    the monthly rate times the expected size. Actuals cover the month's expenses that are strictly
    above the forecast's threshold.
    """
    counts_df = materialize(
        repartition_by_size(expenses_df.select("ledger_id", "ts", "amount"), "amount")
        .groupBy("ledger_id", "part", month_start("ts").alias("month"), "amount")
        .agg(
            F.count("ts").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("n") > 0)
        .drop("part")
        .withColumn("band", magnitude_band(F.col("amount")))
    )
    row_count = counts_df.count()
    month = F.col("month")
    thresholds_df = materialize(_thresholds_by_origin(counts_df, row_count, settings))
    amounts_df = counts_df.drop("first_ts", "last_ts")
    exceedances_df = join_ledger_facts(
        amounts_df, thresholds_df, block=amount_block(), row_count=row_count
    )
    exceedances_df = exceedances_df.filter(F.col("amount") > F.col("threshold"))

    tail_fits_df = events.fit_tails(
        exceedances_df.filter(month <= F.col("origin")), _ORIGIN_KEYS
    )
    # Use a range predicate: an equality would become a join key and make Spark repartition the join.
    is_next_month = (month > F.col("origin")) & (month <= F.col("next_month"))
    actuals_df = (
        exceedances_df.filter(is_next_month)
        .groupBy(_ORIGIN_KEYS)
        .agg(
            F.sum("n").alias("count"),
            F.sum(F.col("amount") * F.col("n")).alias("total"),
        )
    )
    rate = events.monthly_rate(F.col("first_ts"), F.col("last_ts")).alias(
        "monthly_rate"
    )
    forecast_months = F.sequence(
        F.add_months("origin", 1), "next_month", F.expr("interval 1 month")
    )
    has_expenses = F.col("month_start") == F.col("next_month")
    return (
        events.expected_event_sizes(thresholds_df, tail_fits_df, _ORIGIN_KEYS)
        .join(thresholds_df.select(*_ORIGIN_KEYS, "next_month", rate), _ORIGIN_KEYS)
        .join(actuals_df, _ORIGIN_KEYS, "left")
        .withColumn("month_start", F.explode(forecast_months))
        .select(
            "ledger_id",
            "month_start",
            "threshold",
            "monthly_rate",
            "shape",
            "scale",
            "expected_size",
            (F.col("monthly_rate") * F.col("expected_size")).alias("expected_amount"),
            F.coalesce(F.when(has_expenses, F.col("count")), F.lit(0)).alias(
                "actual_count"
            ),
            total_or_zero(F.when(has_expenses, F.col("total"))).alias("actual_amount"),
        )
    )
