"""Monthly goals: generation from the previous month, sampling for display, and progress tracking."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.numeric import (
    TOTAL_TYPE,
    format_fixed_point,
    total_or_zero,
    sum_amount_where,
)
from ledgerloom.functions.parsing import parse_exact_number, parse_number
from ledgerloom.functions.text import trimmed
from ledgerloom.operators import monthly
from ledgerloom.operators.series import fill_gaps
from ledgerloom.operators.sheets import pivot_metrics
from ledgerloom.operators.skew import amount_block, join_ledger_facts, position_block
from ledgerloom.operators.spending import is_discretionary
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import (
    BALANCE_GOAL,
    CATEGORY_GOAL,
    EVENT_GOAL,
    EXPENSE,
    INCOME,
    METRICS,
)

MEASURE_KEYS = ("ledger_id", "goal_type", "goal_category")


def _balance_target(balance: Column, settings: Settings) -> Column:
    """Return `balance * goal_factor` rounded to the nearest hundred, or 0 unless it is positive."""
    return total_or_zero(
        F.when(balance > 0, F.bround(balance * F.lit(settings.goal_factor), -2))
    )


def _category_target(baseline: Column, settings: Settings) -> Column:
    """Return `baseline * goal_factor` to the nearest ten; null if `baseline` is below `goal_floor`."""
    target = F.bround(baseline * F.lit(settings.goal_factor), -1).cast(TOTAL_TYPE)
    return F.when(baseline >= F.lit(settings.goal_floor), target)


def balance_goals(balances: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each ledger's minimum balance target for the new month."""
    balance = F.col("balance")
    return balances.select(
        "ledger_id",
        balance,
        _balance_target(balance, settings).alias("target_value"),
        F.when(balance < 0, "turn_positive").otherwise("stay_positive").alias("aim"),
    )


def event_count_goals(metric_rows: DataFrame) -> DataFrame:
    """Return the maximum number of large expenses for each ledger with a numeric stored event rate."""
    return (
        pivot_metrics(metric_rows.filter(F.col("metric") == METRICS["monthly_rate"]))
        .select(
            "ledger_id",
            parse_number("monthly_rate").alias("stored_rate"),
            F.bround(parse_exact_number("monthly_rate"))
            .cast("bigint")
            .alias("target_value"),
        )
        .filter(F.col("target_value").isNotNull())
    )


def category_goals(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a spending cap for each goal category whose monthly spend is at least `goal_floor`."""
    categories = list(settings.goal_categories)
    category_no = F.array_position(
        F.lit(categories).cast("array<string>"), F.col("category")
    )
    return (
        monthly.category_expenses(rows.filter(F.col("category").isin(categories)))
        .select(
            "ledger_id",
            "category",
            category_no.cast("int").alias("category_no"),
            F.col("amount").alias("baseline"),
            _category_target(F.col("amount"), settings).alias("target_value"),
        )
        .filter(F.col("target_value").isNotNull())
    )


def _sampling_key(settings: Settings) -> Column:
    """Return a uniform, deterministic sort key hashed from the seed, ledger, month and goal number."""
    goal_hash = F.xxhash64(
        F.lit(settings.seed).cast("bigint"), "ledger_id", "goal_month", "goal_no"
    )
    return F.struct(goal_hash.alias("ticket"), "goal_no")


def _sampling_rank(settings: Settings, *partition_cols: str) -> Column:
    return F.row_number().over(
        Window.partitionBy("ledger_id", *partition_cols).orderBy(
            _sampling_key(settings)
        )
    )


def sample_displayed_goals(
    goals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `goal_count` and flag each ledger's goals with the lowest sampling keys as `is_displayed`."""
    goals = goals.withColumn("lot", _sampling_key(settings))
    cutoffs = (
        goals.withColumn("place", _sampling_rank(settings))
        .filter(F.col("place") <= settings.goals_displayed)
        .groupBy("ledger_id")
        .agg(F.max("lot").alias("cutoff"))
    )
    counts = goals.groupBy("ledger_id").agg(F.count("*").alias("goal_count"))
    sampling_stats = counts.join(cutoffs, "ledger_id", "left")
    return (
        join_ledger_facts(goals, sampling_stats, block=position_block("goal_no"))
        .withColumn(
            "is_displayed", F.coalesce(F.col("lot") <= F.col("cutoff"), F.lit(False))
        )
        .drop("lot", "cutoff")
    )


def new_goals(
    balances: DataFrame,
    rows: DataFrame,
    metric_rows: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the goals table rows for the month of `as_of`, for every ledger in `balances`.

    `balances` and `rows` cover the closed month. Goals are numbered from 1: the balance, the
    number of large expenses, then the categories in their configured order.
    """

    def to_goal_rows(
        df: DataFrame,
        goal_type: str,
        order: Column,
        description: Column,
        *extra_cols: str,
    ) -> DataFrame:
        return df.select(
            "ledger_id",
            order.alias("order"),
            F.lit(goal_type).alias("goal_type"),
            description.alias("description"),
            F.col("target_value").cast(TOTAL_TYPE),
            *extra_cols,
        )

    target_text = format_fixed_point(F.col("target_value"), 0)
    balance_text = F.when(
        F.col("balance") < 0, "Bring the balance back above zero."
    ).otherwise(
        F.format_string("End the month with a balance of at least $%s.", target_text)
    )
    event_text = F.format_string("Make no more than %s large expenses.", target_text)
    category_text = F.format_string("Spend at most $%s on %s.", target_text, "category")

    event_targets = event_count_goals(metric_rows).join(
        balances, "ledger_id", "left_semi"
    )
    category_targets = category_goals(rows, settings)
    all_goals = (
        to_goal_rows(
            balance_goals(balances, settings), BALANCE_GOAL, F.lit(-1), balance_text
        )
        .unionByName(to_goal_rows(event_targets, EVENT_GOAL, F.lit(0), event_text))
        .unionByName(
            to_goal_rows(
                category_targets,
                CATEGORY_GOAL,
                F.col("category_no"),
                category_text,
                "category",
                "baseline",
            ),
            allowMissingColumns=True,
        )
    )
    goal_no = F.row_number().over(Window.partitionBy("ledger_id").orderBy("order"))
    return all_goals.select(
        "ledger_id",
        goal_no.cast("bigint").alias("goal_no"),
        "goal_type",
        "description",
        "target_value",
        F.coalesce("category", F.lit("")).alias("category"),
        "baseline",
        F.lit(dates.current_month(as_of)).alias("goal_month"),
        dates.local_timestamp_lit(as_of).alias("created_at"),
    ).withColumn("is_displayed", _sampling_rank(settings) <= settings.goals_displayed)


def replace_goals(existing_goals: DataFrame, incoming_goals: DataFrame) -> DataFrame:
    """Replace all existing goals of each ledger in `incoming_goals`; other ledgers keep theirs."""
    updated_ledgers = incoming_goals.filter(F.col("goal_no") == 1).select(
        "ledger_id", F.lit(True).alias("is_renewed")
    )
    unchanged_goals = (
        join_ledger_facts(
            existing_goals, updated_ledgers, "left", block=position_block("goal_no")
        )
        .filter(F.col("is_renewed").isNull())
        .drop("is_renewed")
    )
    return incoming_goals.unionByName(unchanged_goals, allowMissingColumns=True)


def find_unsynced_goals(output_goals: DataFrame, source_goals: DataFrame) -> DataFrame:
    """Return the goals generated by a month close that are newer than all the ledger's source goals."""
    latest_source_times = source_goals.groupBy("ledger_id").agg(
        F.max("created_at").alias("newest")
    )
    is_newer = F.coalesce(F.col("created_at") > F.col("newest"), F.lit(True))
    generated_goals = output_goals.filter(F.col("is_displayed").isNotNull())
    return (
        generated_goals.join(latest_source_times, "ledger_id", "left")
        .filter(is_newer)
        .drop("newest")
    )


def filter_entries_since(entries: DataFrame, month: date) -> DataFrame:
    """Return the live entries that count towards a month's goals: those on or after its first day."""
    return entries.filter(F.col("entry_date") >= F.lit(month))


def money_measures(entries: DataFrame) -> DataFrame:
    """Aggregate the balance and per-category spend in the `goal_measures` schema; supports streaming."""

    def measure_struct(goal_type: str, category: Column, value: Column) -> Column:
        return F.struct(
            F.lit(goal_type).alias("goal_type"),
            category.alias("goal_category"),
            value.alias("value"),
        )

    amount = F.col("amount")
    txn_type = F.col("txn_type")
    signed_amount = F.when(txn_type == INCOME, amount).when(
        txn_type == EXPENSE, -amount
    )
    measures = F.array(
        measure_struct(BALANCE_GOAL, F.lit(""), signed_amount),
        measure_struct(
            CATEGORY_GOAL, F.col("category"), F.when(txn_type == EXPENSE, amount)
        ),
    )
    return (
        entries.select("ledger_id", F.inline(measures))
        .filter(F.col("value").isNotNull())
        .groupBy(*MEASURE_KEYS)
        .agg(F.sum("value").cast(TOTAL_TYPE).alias("progress_value"))
    )


def event_measures(expenses: DataFrame, stored_thresholds: DataFrame) -> DataFrame:
    """Count the discretionary expenses above the stored threshold, in the `goal_measures` schema.

    Expenses are pre-aggregated by ledger and amount, then joined to the thresholds by amount block
    to limit skew.
    """
    counts = expenses.groupBy("ledger_id", "amount").count()
    return (
        join_ledger_facts(
            counts, stored_thresholds, block=amount_block(), blocks_of=expenses
        )
        .filter(F.col("amount") > F.col("threshold"))
        .groupBy("ledger_id")
        .agg(F.lit(EVENT_GOAL), F.lit(""), F.sum("count").cast(TOTAL_TYPE))
        .toDF(*MEASURE_KEYS, "progress_value")
    )


def goal_measures(
    entries: DataFrame,
    stored_thresholds: DataFrame,
    month: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate cleaned live entries from `month` onward into goal progress measures.

    Returns a `progress_value` per ledger, `goal_type` and `goal_category`. `goal_category` is empty
    except for category goals.
    """
    entries = filter_entries_since(entries, month)
    events = event_measures(
        entries.filter(is_discretionary(settings)), stored_thresholds
    )
    return money_measures(entries).unionByName(events)


def goal_progress(
    goals: DataFrame, measures: DataFrame, how: str = "left", keep: Sequence[str] = ()
) -> DataFrame:
    """Join goals to their measures and compute progress; `how="inner"` drops unmatched goals.

    `progress_ratio` is 0 if the target is null or zero. A balance goal's ratio is capped at 1;
    category and event goals are limits, which can be exceeded (`is_over_limit`). `keep` lists
    additional goal columns to pass through.
    """
    goal_type = F.col("goal_type")
    target = F.col("target_value")
    category = F.when(goal_type == CATEGORY_GOAL, trimmed("category")).otherwise("")
    value = total_or_zero("progress_value")
    ratio = F.coalesce(
        F.try_divide(value.cast("double"), target.cast("double")) + 0, F.lit(0.0)
    )
    is_over_limit = goal_type.isin(CATEGORY_GOAL, EVENT_GOAL) & (value > target)
    return (
        goals.withColumn("goal_category", category)
        .join(measures, list(MEASURE_KEYS), how)
        .select(
            "ledger_id",
            "goal_no",
            "goal_type",
            "target_value",
            value.alias("progress_value"),
            F.least(ratio, F.when(goal_type == BALANCE_GOAL, 1.0)).alias(
                "progress_ratio"
            ),
            F.coalesce(is_over_limit, F.lit(False)).alias("is_over_limit"),
            *keep,
        )
    )


def _spent_columns(settings: Settings) -> dict[str, str]:
    return {
        f"spent_{index}": category
        for index, category in enumerate(settings.goal_categories)
    }


def _monthly_measures(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Return a gap-filled monthly series per ledger with the balance and `_spent_columns`."""
    spent_cols = _spent_columns(settings)
    category_sums = [
        sum_amount_where(
            (F.col("txn_type") == EXPENSE) & (F.col("category") == category)
        ).alias(column)
        for column, category in spent_cols.items()
    ]
    months = monthly.aggregate_by_month(
        transactions, [], *monthly.balance_aggregates(), *category_sums
    )
    return fill_gaps(
        months,
        "month_start",
        "month",
        dict.fromkeys(["balance", *spent_cols], F.lit(0)),
    )


def replay_monthly_goals(
    transactions: DataFrame, metric_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the goals each month close would set for the next month, sampled per month.

    Targets, numbering and sampling keys match `new_goals`; the event goal uses the stored rate.
    """

    def goal_struct(goal_type: str, category: str, target: Column) -> Column:
        fields = {
            "goal_type": F.lit(goal_type),
            "category": F.lit(category),
            "target_value": target,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    candidates = F.array(
        goal_struct(BALANCE_GOAL, "", _balance_target(F.col("balance"), settings)),
        goal_struct(EVENT_GOAL, "", F.col("target_value").cast(TOTAL_TYPE)),
        *[
            goal_struct(
                CATEGORY_GOAL, category, _category_target(F.col(column), settings)
            )
            for column, category in _spent_columns(settings).items()
        ],
    )
    goals = F.filter(
        candidates, lambda candidate: candidate["target_value"].isNotNull()
    )
    return (
        _monthly_measures(transactions, settings)
        .join(event_count_goals(metric_rows), "ledger_id", "left")
        .withColumn("goal_month", F.add_months("month_start", 1))
        .select("ledger_id", "goal_month", F.posexplode(goals))
        .withColumn("goal_no", F.col("pos").cast("bigint") + 1)
        .select("ledger_id", "goal_month", "goal_no", "col.*")
        .withColumn(
            "is_displayed",
            _sampling_rank(settings, "goal_month") <= settings.goals_displayed,
        )
    )


def attainment_history(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the balance and category goals of each past month and flag those that were met."""
    spent_cols = _spent_columns(settings)
    months = _monthly_measures(transactions, settings)
    month_window = Window.partitionBy("ledger_id").orderBy("month_start")

    def goal_struct(goal_type: str, category: str, target_fn, column: str) -> Column:
        return F.struct(
            F.lit(goal_type).alias("goal_type"),
            F.lit(category).alias("category"),
            target_fn(F.col("before")[column], settings).alias("target_value"),
            F.col(column).alias("actual_value"),
        )

    goals = F.array(
        goal_struct(BALANCE_GOAL, "", _balance_target, "balance"),
        *[
            goal_struct(CATEGORY_GOAL, category, _category_target, column)
            for column, category in spent_cols.items()
        ],
    )
    actual = F.col("actual_value")
    target = F.col("target_value")
    is_lower_bound = F.col("goal_type") == BALANCE_GOAL
    is_met = F.when(is_lower_bound, actual >= target).otherwise(actual <= target)
    return (
        months.withColumn(
            "before", F.lag(F.struct("balance", *spent_cols)).over(month_window)
        )
        .filter(F.col("before").isNotNull())
        .select("ledger_id", F.col("month_start").alias("goal_month"), F.inline(goals))
        .filter(target.isNotNull())
        .withColumn("is_met", is_met)
    )
