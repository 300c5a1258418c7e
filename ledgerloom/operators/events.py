"""Frequency and size of large expenses, modeled with the peaks-over-threshold method."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import elapsed_days
from ledgerloom.kernels import pareto
from ledgerloom.kernels.arrays import flatten, split
from ledgerloom.operators.quantiles import row_weight
from ledgerloom.operators.skew import spread

DAYS_PER_MONTH = 30

# Relative width of the excess histogram bins. Binning changes the mean log-likelihood by less than
# 1e-8 and keeps each ledger under a million bins, regardless of its size.
BIN_WIDTH = 1e-4


def monthly_rate(first_ts: Column, last_ts: Column) -> Column:
    """Return `event_count` per month (minimum span of one month), or null if `first_ts` is null."""
    days = F.greatest(elapsed_days(first_ts, last_ts), F.lit(DAYS_PER_MONTH))
    return F.when(first_ts.isNotNull(), F.col("event_count") * DAYS_PER_MONTH / days)


def event_rates(timestamps: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute each ledger's large events per month, using a minimum time span of one month.

    `timestamps` must include the `ts` of the first and last expense. `span_days` and
    `monthly_rate` are null for a ledger with no dated expenses.
    """
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")
    spans = timestamps.groupBy("ledger_id").agg(F.min("ts"), F.max("ts"))
    return thresholds.join(
        spans.toDF("ledger_id", "first_ts", "last_ts"), "ledger_id"
    ).select(
        "ledger_id",
        "event_count",
        elapsed_days(first_ts, last_ts).alias("span_days"),
        monthly_rate(first_ts, last_ts).alias("monthly_rate"),
    )


def _bin_excesses(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each ledger's excesses into a bounded `bins` array, normalized by `max_excess`.

    Bins are evenly spaced in the log-odds of the excess, so they narrow towards both 0 and the
    maximum, where the likelihood is most sensitive. The maximum gets its own bin (with a null
    key). In a typical ledger, nearly every other amount also gets its own bin.
    """
    excess = F.col("amount") - F.col("threshold")
    weight = row_weight(events)
    log_odds = F.log(excess) - F.log(F.col("max_amount") - F.col("amount"))
    group_cols = [*keys, "threshold", "max_excess"]
    bins = (
        events.withColumn(
            "max_excess", (F.col("max_amount") - F.col("threshold")).cast("double")
        )
        .groupBy(*group_cols, F.floor(log_odds / BIN_WIDTH).alias("bin"))
        .agg(F.sum(weight).alias("n"), F.sum(excess * weight).alias("total"))
    )
    relative = F.least(F.col("total") / (F.col("n") * F.col("max_excess")), F.lit(1.0))
    return (
        spread(bins, *keys)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("event_count"),
            (F.sum("total").cast("double") / F.sum("n")).alias("mean_excess"),
            F.sort_array(
                F.collect_list(F.struct(relative.alias("relative"), "n"))
            ).alias("bins"),
        )
    )


def fit_tails(events: DataFrame, keys: Sequence[str] = ("ledger_id",)) -> DataFrame:
    """Fit a generalized Pareto distribution to each ledger's threshold excesses.

    `events` holds the rows flagged as large by `spending.flag_large_events`. `shape` and `scale`
    are maximum likelihood estimates subject to shape >= -1; `mean_log_lik` is the mean log density
    at those estimates. With additional `keys`, one distribution is fitted per key combination.
    """

    @F.arrow_udf("mean_log_lik double, shape double, scale double")
    def fit_pareto(excesses: pa.Array, counts: pa.Array) -> pa.Array:
        histograms = zip(split(*flatten(excesses)), split(*flatten(counts)))
        fits = np.array([pareto.fit(*bins) for bins in histograms]).reshape(-1, 3)
        return pa.StructArray.from_arrays(
            list(fits.T), ["mean_log_lik", "shape", "scale"]
        )

    return (
        _bin_excesses(events, keys)
        .withColumn("fit", fit_pareto("bins.relative", "bins.n"))
        .select(
            *keys,
            F.col("threshold").cast("double"),
            "event_count",
            "mean_excess",
            "max_excess",
            "fit.shape",
            (F.col("fit.scale") * F.col("max_excess")).alias("scale"),
            (F.col("fit.mean_log_lik") - F.log("max_excess")).alias("mean_log_lik"),
        )
    )


def expected_event_sizes(
    thresholds: DataFrame, tails: DataFrame, keys: Sequence[str] = ("ledger_id",)
) -> DataFrame:
    """Estimate the `expected_size` of each ledger's next large expense; `basis` names the method.

    The distribution has no finite mean when shape >= 1, so the estimate falls back to the observed
    mean excess. The expected size is 0 for a ledger with no events.
    """
    threshold = F.col("threshold").cast("double")
    shape = F.col("shape")
    expected_size = (
        F.when(shape < 1, threshold + F.col("scale") / (1 - shape))
        .when(shape >= 1, threshold + F.col("mean_excess"))
        .otherwise(0.0)
    )
    basis = (
        F.when(shape < 1, "tail_mean")
        .when(shape >= 1, "mean_excess")
        .otherwise("no_events")
    )
    fits = tails.select(*keys, "mean_excess", "shape", "scale")
    return thresholds.join(fits, list(keys), "left").select(
        *keys,
        threshold.alias("threshold"),
        "event_count",
        "mean_excess",
        F.coalesce(shape, F.lit(0.0)).alias("shape"),
        "scale",
        expected_size.alias("expected_size"),
        basis.alias("basis"),
    )
