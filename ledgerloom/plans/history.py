"""Full-history jobs: incremental category totals and backfill of monthly closes."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions import dates
from ledgerloom.functions.numeric import TOTAL_TYPE
from ledgerloom.operators import cleaning, monthly
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import files, tables
from ledgerloom.sources.batches import KeyedTable
from ledgerloom.sources.snapshots import write_table

# Batch number of the initial load. Later batches use their month index as the batch number.
FIRST_LOAD = 0

_TOTALS_SCHEMA = (
    "ledger_id bigint, month_start date, txn_type string, category string, "
    f"amount {TOTAL_TYPE}, txn_count bigint, last_synced_at timestamp_ntz"
)


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _is_synced_since(month_index: int) -> Column:
    return F.col("synced_at") >= dates.local_timestamp_lit(
        datetime(month_index // 12, month_index % 12 + 1, 1)
    )


def _aggregate_synced_rows(df: DataFrame) -> DataFrame:
    transactions = cleaning.clean_transactions(df, "synced_at")
    return monthly.monthly_totals(
        transactions, F.max("synced_at").alias("last_synced_at")
    )


def totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of totals keyed by ledger, month, type and category."""
    path = files.join_path(output, "monthly_totals")
    schema = StructType.fromDDL(_TOTALS_SCHEMA)
    partition_expr = F.unix_date("month_start")
    return KeyedTable(spark, path, schema, monthly.TOTAL_KEYS, partition_expr)


def merge_batch(table: KeyedTable, batch_df: DataFrame, batch_no: int) -> None:
    """Merge a batch of synced rows into the totals, reading only the affected months."""
    table.accumulate(_aggregate_synced_rows(batch_df), batch_no, last_synced_at=F.max)


def merge_monthly_totals(
    spark: SparkSession, source: str, output: str, first_load_before: date
) -> DataFrame:
    """Incrementally merge the synced rows into the stored totals and return the totals.

    Rows synced before the month of `first_load_before` form the initial load, and each later month
    of `synced_at` is one batch. Subsequent calls reprocess the latest stored batch, since its month
    may have received more rows, and resume from there without reading older rows.
    """
    synced_df = tables.SYNCED_LEDGER_ROWS.read(spark, source)
    table = totals_table(spark, output)
    resume_at = max(table.changes.batches(), default=FIRST_LOAD)
    if resume_at == FIRST_LOAD:
        resume_at = _month_index(first_load_before)
        merge_batch(table, synced_df.filter(~_is_synced_since(resume_at)), FIRST_LOAD)

    months = (
        synced_df.filter(_is_synced_since(resume_at))
        .select(dates.month_start("synced_at"))
        .distinct()
    )
    for month_index in sorted(_month_index(month) for (month,) in months.collect()):
        batch_df = synced_df.filter(
            _is_synced_since(month_index) & ~_is_synced_since(month_index + 1)
        )
        merge_batch(table, batch_df, month_index)
    return table.read()


def backfill_closes(
    spark: SparkSession, source: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Close every month of every ledger, then overwrite and return the `month_history` table."""
    totals = monthly.monthly_totals(
        cleaning.parse_rows(tables.LEDGER_ROWS.read(spark, source))
    )
    history = monthly.month_history(monthly.summarize_months(totals), settings)
    return write_table(
        history, files.join_path(output, "month_history"), partition_by="month_start"
    )
