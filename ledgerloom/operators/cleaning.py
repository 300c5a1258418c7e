"""Parse raw sheet rows into typed transactions and report data quality issues."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import MONEY_TYPE
from ledgerloom.functions.parsing import parse_amount, parse_timestamp
from ledgerloom.functions.text import or_empty, trimmed
from ledgerloom.operators.skew import repartition_by_size
from ledgerloom.vocabulary import EXPENSE, INCOME, SHEET_COLUMNS


def _money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))


def clean_amounts(df: DataFrame) -> DataFrame:
    """Parse `amount` as `MONEY_TYPE`. Unparseable values become 0, with `is_readable` false."""
    return df.withColumn("amount", parse_amount("amount")).withColumns(
        {"is_readable": F.col("amount").isNotNull(), "amount": _money_or_zero("amount")}
    )


def clean_dates(df: DataFrame) -> DataFrame:
    """Parse `txn_date` into `ts` and `day`. Both are null if the date is unparseable."""
    return df.withColumn("ts", parse_timestamp("txn_date")).withColumn(
        "day", F.to_date("ts")
    )


def prefilter_by_month(df: DataFrame, month: date) -> DataFrame:
    """Return a superset of the rows in `month`, using a cheap string filter that is pushed down."""
    month_strings = sorted({f"{month.month}", f"{month.month:02}"})
    patterns = [
        f"{month.year}{separator}{month_str}"
        for separator in "-/"
        for month_str in month_strings
    ]
    return df.filter(reduce(or_, map(F.col("txn_date").contains, patterns)))


def parse_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Like `clean_transactions`, but leave a missing `txn_type` null.

    The analyses only use the type in comparisons, and leaving the column unmodified allows
    predicate pushdown.
    """
    category = trimmed("category").alias("category")
    return clean_dates(clean_amounts(df)).select(
        "ledger_id", "row_no", "ts", "day", "txn_type", category, "amount", *extra_cols
    )


def clean_transactions(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed transaction per sheet row, with `extra_cols` passed through at the end.

    No rows are dropped or deduplicated. The category is trimmed but the type is not, so a type with
    surrounding whitespace is neither income nor expense. Only `ts` and `day` can be null.
    """
    return parse_rows(df, *extra_cols).withColumn("txn_type", or_empty("txn_type"))


def clean_live_entries(entries_df: DataFrame) -> DataFrame:
    """Normalize already typed entries like transactions: trim the category and fill nulls."""
    return entries_df.withColumns(
        {
            "txn_type": or_empty("txn_type"),
            "category": trimmed("category"),
            "amount": _money_or_zero("amount"),
        }
    )


def unreadable_rows(df: DataFrame) -> DataFrame:
    """Return raw rows with an unparseable amount or date, with a `reason` for the owner to fix."""
    reason = F.concat_ws(
        ", ",
        F.when(parse_amount("amount").isNull(), "unreadable amount"),
        F.when(parse_timestamp("txn_date").isNull(), "unreadable date"),
    )
    return df.withColumn("reason", reason).filter(F.col("reason") != "")


def quality_report(df: DataFrame) -> DataFrame:
    """Count invalid amounts, dates, types and categories, and likely duplicates, per ledger.

    Identical entries are grouped first, which detects duplicates and parses each entry only once.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    sheet_cols = list(SHEET_COLUMNS.values())
    filled_df = df.select(
        "ledger_id", *[or_empty(name).alias(name) for name in sheet_cols]
    )
    grouped = repartition_by_size(filled_df, *sheet_cols).groupBy(
        "ledger_id", "part", *sheet_cols
    )
    entry_counts_df = grouped.agg(F.count("*").alias("copies"))
    return (
        clean_dates(clean_amounts(entry_counts_df))
        .withColumn("trimmed_category", trimmed("category"))
        .groupBy("ledger_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(~F.col("is_readable")).alias("bad_amounts"),
            count_rows_where(F.col("day").isNull()).alias("bad_dates"),
            count_rows_where(~F.col("txn_type").isin(EXPENSE, INCOME)).alias(
                "other_types"
            ),
            count_rows_where(F.col("trimmed_category") == "").alias("blank_categories"),
            count_rows_where(F.col("trimmed_category") != F.col("category")).alias(
                "padded_categories"
            ),
            F.sum(F.col("copies") - 1).alias("repeated_entries"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
