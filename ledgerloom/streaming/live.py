"""Streaming jobs that evaluate live entries against stored calibration results.

Stored sheets are parsed once, at job startup. Entries can arrive arbitrarily late, so running
totals are stored in tables, and each micro-batch reads only the partitions it affects.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.numeric import MONEY_TYPE, TOTAL_TYPE, sum_amount_where
from ledgerloom.operators import cleaning, goals, sheets, spending, stored_model
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.sources import tables
from ledgerloom.sources.batches import BATCH, BatchLog, ledger_bucket
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.job import StreamContext, StreamJob

_DAY_KEY_SCHEMA = "ledger_id bigint, entry_date date"
_ALERT_SCHEMA = (
    "ledger_id bigint, logged_at timestamp_ntz, entry_date date, category string, "
    f"amount {MONEY_TYPE}, threshold double, excess double"
)
_DAY_TOTALS_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, habitual_amount {TOTAL_TYPE}, habitual_count bigint, "
    f"large_amount {TOTAL_TYPE}, large_count bigint"
)
_GOAL_PROGRESS_SCHEMA = f"ledger_id bigint, goal_type string, goal_category string, progress_value {TOTAL_TYPE}"
_CATEGORY_TOTALS_SCHEMA = (
    f"ledger_id bigint, day date, category string, amount {TOTAL_TYPE}"
)
_PATTERN_SCHEMA = f"{_DAY_KEY_SCHEMA}, model_row_no bigint, cluster_id string, cluster_name string, distance double"

# Batch ID for the initial state; it precedes the stream's first micro-batch.
_INITIAL_BATCH_ID = -1


def _read_entries(feed: StreamContext) -> DataFrame:
    return cleaning.clean_live_entries(feed.stream(tables.LIVE_ENTRIES))


def _read_expenses(feed: StreamContext) -> DataFrame:
    return spending.discretionary_expenses(_read_entries(feed), feed.settings)


def _read_dated_expenses(feed: StreamContext) -> DataFrame:
    return _read_expenses(feed).filter(F.col("entry_date").isNotNull())


def _load_thresholds(feed: StreamContext) -> DataFrame:
    return materialize(sheets.parse_stored_thresholds(feed.static(tables.PARAM_ROWS)))


def _filter_to_batch_ledgers(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Filter stored rows to the batch's ledgers, broadcasting small ID sets to avoid a shuffle."""
    ledger_ids = broadcast_if_small(
        materialize(batch_df.select("ledger_id").distinct()), 16
    )
    return stored_df.join(ledger_ids, "ledger_id", "left_semi")


def large_event_alerts(feed: StreamContext) -> StreamJob:
    """Append an alert for every expense above its ledger's stored threshold."""
    job_name = "large_event_alerts"
    thresholds = _load_thresholds(feed)
    alert_log = BatchLog(
        feed.spark, feed.path(job_name, "table"), StructType.fromDDL(_ALERT_SCHEMA)
    )

    def write_alerts(expenses: DataFrame, batch_id: int) -> None:
        large_expenses = spending.flag_large_live_expenses(expenses, thresholds).filter(
            F.col("is_large")
        )
        alert_log.write(
            large_expenses.withColumn("excess", F.col("amount") - F.col("threshold")),
            batch_id,
        )

    return feed.batchwise(
        job_name,
        _read_expenses(feed),
        write_alerts,
        lambda: alert_log.read(alert_log.batches()).drop(BATCH),
    )


def daily_spend(feed: StreamContext) -> StreamJob:
    """Maintain each ledger's daily habitual and large spending, split at its stored threshold."""
    job_name = "daily_spend"
    thresholds = _load_thresholds(feed)
    day_partition = F.unix_date("entry_date")
    table = feed.keyed_table(
        job_name, _DAY_TOTALS_SCHEMA, "ledger_id", "entry_date", part=day_partition
    )

    def accumulate_totals(expenses: DataFrame, batch_id: int) -> None:
        flagged_expenses = spending.flag_large_live_expenses(expenses, thresholds)
        table.accumulate(spending.live_day_totals(flagged_expenses), batch_id)

    return feed.batchwise(
        job_name, _read_dated_expenses(feed), accumulate_totals, table.read
    )


def goal_progress(feed: StreamContext, month: date) -> StreamJob:
    """Maintain each goal's progress over the entries booked from `month` onward.

    Balances and category sums use Spark's state store, so a micro-batch looks up only the affected
    keys. Counting large events requires a join with the thresholds, and only a batch join can split
    a skewed ledger, so the per-ledger counts are stored in a table. A micro-batch upserts only the
    goals whose measure changed. All goals start at zero. Each month has its own table and state.
    """
    job_name = f"goal_progress_{month:%Y-%m}"
    thresholds = _load_thresholds(feed)
    goal_rows = feed.static(tables.GOAL_ROWS)
    events_table = feed.keyed_table(
        job_name,
        _GOAL_PROGRESS_SCHEMA,
        *goals.MEASURE_KEYS,
        name="events",
        part=ledger_bucket(),
    )
    initial_progress = goals.goal_progress(
        goal_rows, events_table.read(before=_INITIAL_BATCH_ID)
    )
    table = feed.keyed_table(job_name, initial_progress.schema, "ledger_id", "goal_no")
    if not table.changes.batches():
        table.upsert(initial_progress, _INITIAL_BATCH_ID)

    def upsert_progress(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = feed.kept(batch_df)
        is_aggregate = F.col("goal_type").isNotNull()
        batch_expenses = batch_df.filter(~is_aggregate)
        events_table.accumulate(
            goals.event_measures(
                batch_expenses, _filter_to_batch_ledgers(batch_expenses, thresholds)
            ),
            batch_id,
        )
        changed_measures = events_table.changes.read([batch_id]).unionByName(
            batch_df.filter(is_aggregate), True
        )
        table.upsert(
            goals.goal_progress(goal_rows, changed_measures, "inner"), batch_id
        )

    entries = goals.filter_entries_since(_read_entries(feed), month)
    expenses = spending.discretionary_expenses(entries, feed.settings).select(
        "ledger_id", "amount"
    )
    stream_df = goals.money_measures(entries).unionByName(
        expenses, allowMissingColumns=True
    )
    return feed.batchwise(job_name, stream_df, upsert_progress, table.read)


def day_patterns(feed: StreamContext) -> StreamJob:
    """Assign each day to its nearest stored pattern, updating the assignment as entries arrive.

    The state holds habitual spending per day and category. Each micro-batch adds to those totals
    and reclassifies the affected days using all of their categories.
    """
    job_name = "day_patterns"
    thresholds = _load_thresholds(feed)
    day_keys = ("ledger_id", "day")
    totals_table = feed.keyed_table(
        job_name,
        _CATEGORY_TOTALS_SCHEMA,
        *day_keys,
        "category",
        name="cells",
        part=F.unix_date("day"),
    )
    table = feed.keyed_table(job_name, _PATTERN_SCHEMA, "ledger_id", "entry_date")
    stored_clusters = stored_model.parse_cluster_rows(feed.static(tables.CENTROID_ROWS))
    valid_clusters = materialize(stored_model.filter_valid_clusters(stored_clusters))

    def reclassify_days(expenses: DataFrame, batch_id: int) -> None:
        category_totals = (
            spending.flag_large_live_expenses(expenses, thresholds)
            .groupBy("ledger_id", F.col("entry_date").alias("day"), "category")
            .agg(sum_amount_where(~F.col("is_large")).alias("amount"))
        )
        totals_table.accumulate(category_totals, batch_id)
        affected_days = totals_table.changes.read([batch_id]).select(*day_keys)
        clusters = _filter_to_batch_ledgers(affected_days, valid_clusters)
        baskets = stored_model.build_day_baskets(
            totals_table.read(matching=affected_days), clusters
        )
        patterns = stored_model.assign_nearest_cluster(baskets, clusters)
        table.upsert(patterns.withColumnRenamed("day", "entry_date"), batch_id)

    return feed.batchwise(
        job_name, _read_dated_expenses(feed), reclassify_days, table.read
    )
