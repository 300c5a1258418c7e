"""Streaming jobs that process newly synced sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning, features, monthly, spending
from ledgerloom.operators.skew import repartition_by_block, position_block
from ledgerloom.settings import Settings
from ledgerloom.sources.batches import DELETED, ledger_bucket
from ledgerloom.sources.tables import LEDGER_ROWS, SYNCED_LEDGER_ROWS
from ledgerloom.streaming.job import StreamContext, StreamJob

_EXPENSE_COUNTS_SCHEMA = "ledger_id bigint, day date, amount decimal(18,2), n bigint"
_STREAK_STATUS_SCHEMA = (
    "ledger_id bigint, last_day date, day_count bigint, amount decimal(28,2), baseline double, "
    "is_low_raw int, low_spend_streak int, longest_streak int"
)


def _read_expenses(feed: StreamContext) -> DataFrame:
    transactions = cleaning.parse_rows(feed.stream(LEDGER_ROWS))
    return spending.discretionary_expenses(transactions, feed.settings)


def ingest(feed: StreamContext) -> StreamJob:
    """Append each row as a typed transaction, with its arrival delay in days."""
    transactions = cleaning.clean_transactions(
        feed.stream(SYNCED_LEDGER_ROWS), "synced_at"
    )
    days_late = F.datediff(F.to_date("synced_at"), "day")
    return feed.appending(
        "synced_transactions", transactions.withColumn("days_late", days_late)
    )


def monthly_balances(feed: StreamContext) -> StreamJob:
    """Maintain monthly income, expense and balance per ledger; late rows update their own month."""
    balances = monthly.balances_by_month(cleaning.parse_rows(feed.stream(LEDGER_ROWS)))
    return feed.upserting("monthly_balances", balances, "ledger_id", "month_start")


def event_thresholds(feed: StreamContext) -> StreamJob:
    """Maintain an approximate large-event threshold per ledger; the state is a quantile sketch."""
    estimates = spending.approximate_thresholds(_read_expenses(feed), feed.settings)
    return feed.upserting("event_thresholds", estimates, "ledger_id")


def _compute_streak_status(expense_counts: DataFrame, settings: Settings) -> DataFrame:
    partitioned_counts = repartition_by_block(
        expense_counts, "day", "amount", "n", block=F.trunc("day", "month")
    )
    flagged_counts = spending.flag_large_events(
        partitioned_counts, spending.event_thresholds(partitioned_counts, settings)
    )
    habitual_totals = flagged_counts.filter(
        ~F.col("is_large") & F.col("day").isNotNull()
    ).withColumn("amount", F.col("amount") * F.col("n"))
    daily_spend = spending.daily_spend(spending.day_totals(habitual_totals, "n"))
    return features.streak_status(
        features.with_low_spend_streaks(daily_spend, settings)
    )


def low_spend_streaks(feed: StreamContext) -> StreamJob:
    """Maintain each ledger's current and longest low-spend streak, matching the batch result.

    A single late row can shift the threshold and change any earlier day, so each affected ledger is
    recomputed from all of its expenses. Spark's state store holds the expenses from each sheet's
    first block under one key, and a micro-batch looks up only the affected keys. The rest of a long
    sheet could be too large for one key, so it is counted by day and amount in an overflow table,
    which is accessed only for those ledgers. A ledger's status is deleted if no habitual days remain.
    """
    job_name = "low_spend_streaks"
    settings = feed.settings
    keys = ("ledger_id", "day", "amount")
    overflow_table = feed.keyed_table(
        job_name, _EXPENSE_COUNTS_SCHEMA, *keys, name="overflow", part=ledger_bucket()
    )
    table = feed.keyed_table(job_name, _STREAK_STATUS_SCHEMA, "ledger_id")

    def recompute_streaks(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = feed.kept(batch_df)
        is_long = F.col("is_long")
        affected_ledgers = batch_df.filter(is_long.isNotNull())
        long_ledgers = batch_df.filter(is_long)
        expense_counts = affected_ledgers.select(
            "ledger_id", F.inline("first_block"), F.lit(1).alias("n")
        )
        if not long_ledgers.isEmpty():
            new_counts = (
                batch_df.filter(is_long.isNull())
                .groupBy(*keys)
                .agg(F.count("*").alias("n"))
            )
            overflow_table.accumulate(new_counts, batch_id)
            expense_counts = expense_counts.unionByName(
                overflow_table.read(matching=long_ledgers.select("ledger_id"))
            )
        status = _compute_streak_status(expense_counts, settings)
        updates = affected_ledgers.select("ledger_id").join(status, "ledger_id", "left")
        table.upsert(updates.withColumn(DELETED, F.col("last_day").isNull()), batch_id)

    expenses = _read_expenses(feed)
    is_first_block = position_block() == 0
    histories = expenses.groupBy("ledger_id").agg(
        F.collect_list(F.when(is_first_block, F.struct("day", "amount"))).alias(
            "first_block"
        ),
        F.bool_or(~is_first_block).alias("is_long"),
    )
    overflow_rows = expenses.filter(~is_first_block).select(*keys)
    stream_df = histories.unionByName(overflow_rows, allowMissingColumns=True)
    return feed.batchwise(job_name, stream_df, recompute_streaks, table.read)
