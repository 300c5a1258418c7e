"""Sync stored transactions with the source sheets by applying inserts, updates and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.functions.numeric import total_or_zero
from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.operators.skew import position_block, spread
from ledgerloom.session import session_option
from ledgerloom.sources import files, tables
from ledgerloom.sources.batches import DELETED, BatchLog, KeyedTable
from ledgerloom.vocabulary import EXPENSE, INCOME

_KEYS = ["ledger_id", "row_no"]
# `day` and `txn_month` are derived from `ts`, so change detection can skip them.
_VALUE_COLUMNS = ["ts", "txn_type", "category", "amount"]
# Unless disabled, Spark shuffles on all join keys even if the inputs are co-partitioned on a subset.
_CO_PARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def mirror_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table mirroring the latest fetch's typed transactions, stored as deltas."""
    path = files.join_path(output, "mirrored_transactions")
    return KeyedTable(spark, path, tables.TRANSACTIONS.schema, _KEYS)


def _join_versions(old_df: DataFrame, new_df: DataFrame, row_count: int) -> DataFrame:
    """Full outer join two versions on their keys, keeping task size independent of `row_count`.

    Adjacent rows are shuffled together in blocks, which compresses far better than scattered rows.
    """

    def repartition_by_block(df: DataFrame) -> DataFrame:
        df = df.withColumn("block", position_block())
        return spread(df, "ledger_id", "block", row_count=row_count)

    return repartition_by_block(old_df).join(
        repartition_by_block(new_df), ["ledger_id", "block", "row_no"], "full"
    )


def apply_fetch(fetch: DataFrame, output: str, fetch_no: int) -> KeyedTable:
    """Diff a full fetch of all sheets against the mirror by row position and upsert the changes.

    Only cleaned values are compared, so editing `1200` to `1,200` is not a change. Fetch numbers
    must increase, but the latest fetch can be reapplied, for example after an interrupted run.
    """
    table = mirror_table(fetch.sparkSession, output)
    if fetch_no < max(table.changes.batches(), default=fetch_no):
        raise tables.InputError(
            f"a later fetch than {fetch_no} has been applied already"
        )
    values = F.struct(*_VALUE_COLUMNS)
    day = F.to_date("ts")
    diff_df = clean_transactions(fetch).select(*_KEYS, values.alias("new"))
    if stored_count := table.size_bound(before=fetch_no):
        stored_df = table.read(before=fetch_no).select(*_KEYS, values.alias("old"))
        joined_df = _join_versions(stored_df, diff_df, stored_count)
        diff_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
    changes_df = diff_df.select(*_KEYS, "new.*", F.col("new").isNull().alias(DELETED))
    with session_option(fetch.sparkSession, _CO_PARTITION_CONF, "false"):
        table.upsert(
            changes_df.withColumns({"day": day, "txn_month": month_label(day)}),
            fetch_no,
        )
    return table


def summarize_restatements(table: KeyedTable, fetch_no: int) -> DataFrame:
    """Return change counts and old and new balances for each ledger and month a fetch changed.

    A row whose date moved to another month counts as updated in both months.
    """
    old = F.col("old")
    new = F.when(~F.col(DELETED), F.col("new"))
    month = F.col("txn_month")
    current = F.when(F.col(DELETED).isNull(), old).otherwise(new)

    def sum_balance(version: Column) -> Column:
        return total_or_zero(
            F.sum(F.when(version["txn_month"] == month, version["signed"]))
        )

    txn_type = F.col("txn_type")
    amount = F.col("amount")
    signed_amount = F.when(txn_type == INCOME, amount).when(
        txn_type == EXPENSE, -amount
    )
    entry = F.struct(month, signed_amount.alias("signed"))
    stored_df = table.read(before=fetch_no).select(*_KEYS, entry.alias("old"))
    changes_df = table.changes.read([fetch_no]).select(
        *_KEYS, entry.alias("new"), DELETED
    )
    months = F.array_compact(
        F.array_distinct(F.array(old["txn_month"], new["txn_month"]))
    )
    return (
        _join_versions(stored_df, changes_df, table.size_bound(before=fetch_no + 1))
        .withColumn("txn_month", F.explode(months))
        .groupBy("ledger_id", month)
        .agg(
            F.count_if(old.isNull()).alias("inserted_rows"),
            F.count_if(old.isNotNull() & ~F.col(DELETED)).alias("updated_rows"),
            F.count_if(DELETED).alias("deleted_rows"),
            sum_balance(old).alias("old_balance"),
            sum_balance(current).alias("new_balance"),
        )
        .filter(F.greatest("inserted_rows", "updated_rows", "deleted_rows") > 0)
    )


def resync(fetch: DataFrame, output: str, fetch_no: int) -> DataFrame:
    """Apply a full fetch of all sheets to the stored transactions and restate the affected months.

    Writes the restatements to the `restatements` log as batch `fetch_no` and returns that batch.
    """
    restatements_df = summarize_restatements(
        apply_fetch(fetch, output, fetch_no), fetch_no
    )
    batch_log = BatchLog(
        fetch.sparkSession,
        files.join_path(output, "restatements"),
        restatements_df.schema,
    )
    with session_option(fetch.sparkSession, _CO_PARTITION_CONF, "false"):
        batch_log.write(restatements_df, fetch_no)
    return batch_log.read([fetch_no]).select(*restatements_df.columns)
