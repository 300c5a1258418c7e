"""Separate habitual spending from large one-off events, and build the daily habitual series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import TOTAL_TYPE, sum_amount_where
from ledgerloom.operators import quantiles
from ledgerloom.operators.series import fill_gaps
from ledgerloom.operators.skew import (
    join_block_facts,
    join_ledger_facts,
    join_ledger_facts_salted,
    spread,
)
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import EXPENSE

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 500


def is_discretionary(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate that matches expenses outside the committed categories."""
    is_committed = F.col("category").isin(*settings.committed_categories)
    return (F.col("txn_type") == EXPENSE) & ~is_committed


def discretionary_expenses(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to discretionary expenses, keeping refunds and undated rows."""
    return transactions.filter(is_discretionary(settings))


def event_thresholds(expenses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each ledger's exact `threshold` between habitual expenses and large events.

    Also returns `expense_count`, `event_count`, `max_amount`, and the largest habitual amount,
    `habitual_limit`.
    """
    return quantiles.exact_quantile(
        expenses, ["ledger_id"], settings.event_quantile
    ).select(
        "ledger_id",
        F.col("value_count").alias("expense_count"),
        F.col("quantile").alias("threshold"),
        F.col("floor_amount").alias("habitual_limit"),
        F.col("count_above").alias("event_count"),
        "max_amount",
    )


def approximate_thresholds(
    expenses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the thresholds in one pass with a mergeable sketch; also supports streaming."""
    estimate = F.percentile_approx(
        F.col("amount").cast("double"), float(settings.event_quantile), SKETCH_ACCURACY
    )
    return expenses.groupBy("ledger_id").agg(
        F.count("*").alias("expense_count"),
        F.max("amount").alias("max_amount"),
        estimate.alias("threshold"),
    )


def count_events(
    expenses: DataFrame, thresholds: DataFrame, blocks_of: DataFrame | None = None
) -> DataFrame:
    """Count each ledger's expenses, and those strictly above a given `threshold`."""
    ledger_thresholds = thresholds.select("ledger_id", "threshold")
    return (
        join_ledger_facts(expenses, ledger_thresholds, blocks_of=blocks_of)
        .groupBy("ledger_id")
        .agg(
            F.count("*").alias("expense_count"),
            F.max("threshold").alias("threshold"),
            F.count_if(F.col("amount") > F.col("threshold")).alias("event_count"),
        )
    )


def flag_large_events(
    blocked_df: DataFrame, thresholds: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Add `is_large`, `threshold` and `max_amount` to expenses that have a `block` column.

    An expense equal to the threshold is habitual. If the thresholds derive from the same
    `repartition_by_block` output, the plan reads and parses its input only once. Set `broadcast`
    only for thresholds measured to be small; it avoids shuffling and sorting the expenses.
    """
    ledger_thresholds = thresholds.select(
        "ledger_id", "threshold", "max_amount", "habitual_limit"
    )
    if broadcast:
        joined_df = blocked_df.join(F.broadcast(ledger_thresholds), "ledger_id").drop(
            "block"
        )
    else:
        joined_df = join_block_facts(blocked_df, ledger_thresholds)
    is_large = F.col("amount") > F.col("habitual_limit")
    return joined_df.withColumn("is_large", is_large).drop("habitual_limit")


def flag_large_live_expenses(
    expenses: DataFrame, stored_thresholds: DataFrame
) -> DataFrame:
    """Add the stored `threshold` and `is_large` to a batch of discretionary live entries.

    `is_large` is false for ledgers without a threshold.
    """
    is_large = F.coalesce(F.col("amount") > F.col("threshold"), F.lit(False))
    return join_ledger_facts_salted(expenses, stored_thresholds).withColumn(
        "is_large", is_large
    )


def live_day_totals(flagged_entries: DataFrame) -> DataFrame:
    """Sum and count habitual and large live entries per ledger and `entry_date`."""
    is_large = F.col("is_large")
    return flagged_entries.groupBy("ledger_id", "entry_date").agg(
        sum_amount_where(~is_large).alias("habitual_amount"),
        F.count_if(~is_large).alias("habitual_count"),
        sum_amount_where(is_large).alias("large_amount"),
        F.count_if(is_large).alias("large_count"),
    )


def day_totals(
    habitual_expenses: DataFrame, dated_count_col: str | None = None
) -> DataFrame:
    """Aggregate habitual expenses into `amount` and `txn_count` per ledger and day.

    For pre-aggregated input, `dated_count_col` names the column that counts dated expenses.
    """
    txn_count = F.sum(dated_count_col) if dated_count_col else F.count("day")
    return (
        habitual_expenses.groupBy("ledger_id", "day").agg(
            F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
            txn_count.alias("txn_count"),
        )
        # Drop the undated group. A filter on `day` would be pushed down and parse each date twice.
        .filter(F.col("txn_count") > 0)
    )


def daily_spend(totals: DataFrame) -> DataFrame:
    """Expand daily totals into a gap-free series from each ledger's first to its last expense.

    Days without expenses are zero-filled, and `day_idx` is the zero-based day index. The result is
    partitioned by ledger, so downstream windows and model fits need no further shuffle.
    """
    fill_values = {"amount": F.lit(0), "txn_count": F.lit(0)}
    return fill_gaps(spread(totals, "ledger_id"), "day", "day", fill_values).select(
        "ledger_id",
        "day",
        F.datediff("day", "series_start").alias("day_idx"),
        "amount",
        "txn_count",
    )
