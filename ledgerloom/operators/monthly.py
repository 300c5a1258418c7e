"""Monthly totals, category rankings and advice.

The operators that take `rows` need only `ledger_id`, `txn_type`, `category` and `amount`, so they
accept either transactions or the output of `monthly_totals`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.numeric import (
    TOTAL_TYPE,
    format_fixed_point,
    total_or_zero,
    sum_amount_where,
)
from ledgerloom.operators.cleaning import clean_transactions, prefilter_by_month
from ledgerloom.operators.series import fill_gaps
from ledgerloom.operators.skew import rank_in_ledger
from ledgerloom.operators.spending import discretionary_expenses
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import EXPENSE, INCOME

TOTAL_KEYS = ("ledger_id", "month_start", "txn_type", "category")

# Message template per advice code. The placeholders are the category, amount and percentage share.
ADVICE_TEMPLATES = {
    "deficit": "Spending exceeded income by $%2$s. Look for expenses that can wait.",
    "surplus": "The month closed with $%2$s to spare. Keep up the pace.",
    "fixed": "The largest category, %1$s ($%2$s, %3$s%%), is a fixed or investment expense.",
    "concentrated": "%1$s alone took %3$s%% of spending ($%2$s). There may be room to save.",
    "diversified": "Spending is well spread: the largest category, %1$s, took %3$s%% ($%2$s).",
}


def month_transactions(sheet_rows: DataFrame, month: date) -> DataFrame:
    """Return cleaned transactions for the sheet rows dated in the month that starts on `month`."""
    candidates = clean_transactions(prefilter_by_month(sheet_rows, month))
    # A null-safe comparison parses each date once; a range filter would parse it three times.
    return candidates.filter(dates.month_start("day").eqNullSafe(F.lit(month)))


def aggregate_by_month(
    transactions: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the dated transactions per ledger, `month_start` and keys, with a `txn_count`."""
    return (
        transactions.withColumn("month_start", dates.month_start("day"))
        .groupBy("ledger_id", "month_start", *keys)
        .agg(*aggregates, F.count("month_start").alias("txn_count"))
        .filter(F.col("txn_count") > 0)
    )


def monthly_totals(transactions: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `amount`, `txn_count` and any extra aggregates per ledger, month, type and category."""
    amount = F.sum("amount").cast(TOTAL_TYPE).alias("amount")
    return aggregate_by_month(
        transactions, ["txn_type", "category"], amount, *aggregates
    )


def balance_aggregates() -> list[Column]:
    """Return the `income`, `expense` and net `balance` aggregates, ignoring other transaction types."""
    income, expense = (
        sum_amount_where(F.col("txn_type") == txn_type)
        for txn_type in (INCOME, EXPENSE)
    )
    balance = (income - expense).cast(TOTAL_TYPE)
    return [income.alias("income"), expense.alias("expense"), balance.alias("balance")]


def balances(rows: DataFrame, ledgers: DataFrame, month: date) -> DataFrame:
    """Compute each ledger's income, expense and balance from one month's rows, defaulting to 0."""
    totals = rows.groupBy("ledger_id").agg(*balance_aggregates())
    return ledgers.join(totals, "ledger_id", "left").select(
        "ledger_id",
        F.lit(month).alias("period_start"),
        F.last_day(F.lit(month)).alias("period_end"),
        *[total_or_zero(name).alias(name) for name in ("income", "expense", "balance")],
    )


def balances_by_month(transactions: DataFrame) -> DataFrame:
    """Compute the balance of every month with a dated income or expense; supports streaming."""
    income_and_expenses = transactions.filter(F.col("txn_type").isin(INCOME, EXPENSE))
    return aggregate_by_month(income_and_expenses, [], *balance_aggregates())


def category_expenses(rows: DataFrame) -> DataFrame:
    """Sum the expense `amount` per ledger and category; refunds can make it 0 or negative."""
    return (
        rows.filter(F.col("txn_type") == EXPENSE)
        .groupBy("ledger_id", "category")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    )


def _expense_share(amount: Column, expense: Column) -> Column:
    return F.when(
        expense > 0, amount.cast("double") / expense.cast("double")
    ).otherwise(0.0)


def category_ranking(rows: DataFrame) -> DataFrame:
    """Rank expense categories by descending amount and add `share` (0 unless the total is positive)."""
    amount = F.col("amount")
    ranked = rank_in_ledger(category_expenses(rows), -amount, "category", "rank_no")
    share = _expense_share(amount, -F.col("ledger_total")).alias("share")
    return ranked.select("ledger_id", "category", amount, share, "rank_no")


def discretionary_ranking(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank only the discretionary expense categories."""
    return category_ranking(discretionary_expenses(rows, settings)).drop("share")


def top_categories(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each ledger's top N categories. Spark applies the limit per partition before shuffling."""
    rank_window = Window.partitionBy("ledger_id").orderBy(
        F.col("amount").desc(), "category"
    )
    return (
        category_expenses(rows)
        .select(
            "ledger_id",
            F.row_number().over(rank_window).alias("rank_no"),
            "category",
            "amount",
        )
        .filter(F.col("rank_no") <= settings.top_categories)
    )


def summarize_months(totals: DataFrame) -> DataFrame:
    """Roll up `monthly_totals` to the balance and largest expense category per ledger and month.

    `top_category` and `top_amount` are null in a month without expenses.
    """
    is_expense = F.col("txn_type") == EXPENSE
    top = F.min(F.when(is_expense, F.struct(-F.col("amount"), "category", "amount")))
    return totals.groupBy("ledger_id", "month_start").agg(
        *balance_aggregates(),
        top["category"].alias("top_category"),
        top["amount"].alias("top_amount"),
    )


def _with_advice_codes(summaries: DataFrame, settings: Settings) -> DataFrame:
    category = F.col("top_category")
    amount = F.col("top_amount")
    expense = F.col("expense")
    is_concentrated = (expense > 0) & (
        amount > expense * F.lit(settings.concentrated_share)
    )
    category_advice = (
        F.when(category.isin(*settings.committed_categories), "fixed")
        .when(is_concentrated, "concentrated")
        .when(category.isNotNull(), "diversified")
    )
    return summaries.withColumns(
        {
            "top_share": F.when(category.isNotNull(), _expense_share(amount, expense)),
            "balance_advice": F.when(F.col("balance") < 0, "deficit").otherwise(
                "surplus"
            ),
            "category_advice": category_advice,
        }
    )


def advice(
    summaries: DataFrame, ledgers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build advice on one month's balance (`seq` 1) and top expense category, if any (`seq` 2)."""

    def advice_struct(
        seq: int, code_col: str, category: Column, amount: Column, share: Column
    ) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.col(code_col).alias("advice_code"),
            category.cast("string").alias("category"),
            amount.alias("amount"),
            share.cast("double").alias("share"),
        )

    advice_items = F.array(
        advice_struct(
            1,
            "balance_advice",
            F.lit(None),
            F.abs(total_or_zero("balance")),
            F.lit(None),
        ),
        advice_struct(
            2,
            "category_advice",
            F.col("top_category"),
            F.col("top_amount"),
            F.col("top_share"),
        ),
    )
    templates = F.map_from_arrays(
        F.lit(list(ADVICE_TEMPLATES)), F.lit(list(ADVICE_TEMPLATES.values()))
    )
    amount_text = format_fixed_point(F.col("amount"), 2)
    percent_text = format_fixed_point(F.bround(F.col("share") * 100), 0)
    return (
        _with_advice_codes(ledgers.join(summaries, "ledger_id", "left"), settings)
        .select("ledger_id", F.inline(advice_items))
        .filter(F.col("advice_code").isNotNull())
        .withColumn(
            "message",
            F.printf(
                templates[F.col("advice_code")], "category", amount_text, percent_text
            ),
        )
    )


def month_history(summaries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a gap-filled monthly series per ledger with a `running_balance` and advice codes."""
    amount_cols = ("income", "expense", "balance")
    months = fill_gaps(
        summaries, "month_start", "month", dict.fromkeys(amount_cols, F.lit(0))
    )
    cumulative_window = Window.partitionBy("ledger_id").orderBy("month_start")
    return _with_advice_codes(months, settings).select(
        "ledger_id",
        "month_start",
        *amount_cols,
        F.sum("balance")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("running_balance"),
        "top_category",
        "top_share",
        "balance_advice",
        "category_advice",
    )
