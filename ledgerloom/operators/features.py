"""Predictors of a day's spending. Each depends only on the calendar and on earlier days.

All operators take the gap-free series of `spending.daily_spend` and share one window, so together
they cost one sort and no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.numeric import cents, total_or_zero
from ledgerloom.functions.statistics import sorted_quantile
from ledgerloom.operators.series import ledger_day_window
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import FEATURES

DAYS_PER_WEEK = 7
SATURDAY = 5
LAGS = (1, 7)
ROLLING_DAYS = (3, 7)


def _preceding_days_window() -> WindowSpec:
    return ledger_day_window().rowsBetween(Window.unboundedPreceding, -1)


def _with_cents(daily: DataFrame) -> DataFrame:
    """Add the amount in `cents` once. Windows that read the same columns are run as one."""
    return (
        daily
        if "cents" in daily.columns
        else daily.withColumn("cents", cents(F.col("amount")))
    )


def with_calendar_features(
    daily: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the weekday (Monday is 0), a weekend flag, and the distances to month end and payday."""
    return daily.withColumns(
        {
            "day_of_week": F.weekday("day"),
            "is_weekend": (F.weekday("day") >= SATURDAY).cast("int"),
            "days_to_month_end": dates.days_to_month_end("day"),
            "days_to_payday": dates.days_to_payday("day", settings.payday),
        }
    )


def with_lag_features(daily: DataFrame) -> DataFrame:
    """Add earlier amounts (`lag_n`) and means of the preceding days (`rolling_mean_n`).

    Before the series starts a lag is 0, and a mean covers only the days that there are.
    """

    def trailing_mean(days: int) -> Column:
        total = F.sum("cents").over(ledger_day_window().rowsBetween(-days, -1))
        return F.coalesce(
            F.try_divide(total, F.least("day_idx", F.lit(days)) * 100), F.lit(0.0)
        )

    lags = {
        f"lag_{days}": total_or_zero(F.lag("amount", days).over(ledger_day_window()))
        for days in LAGS
    }
    means = {f"rolling_mean_{days}": trailing_mean(days) for days in ROLLING_DAYS}
    return _with_cents(daily).withColumns(lags | means)


def with_baselines(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add what counts as cheap for the day, and `is_low_raw` if the day is strictly below that.

    `weekday_baseline` is the lower quantile of the `history_days` same weekdays before it. Until
    there are enough of those, `baseline` falls back on the quantile of all earlier days.
    """
    weeks = settings.baseline_weeks
    least = settings.baseline_min_days
    warm_up_days = DAYS_PER_WEEK * least
    day_idx = F.col("day_idx")
    window = ledger_day_window()
    is_warming_up = day_idx < warm_up_days
    history_days = F.least((day_idx / DAYS_PER_WEEK).cast("int"), F.lit(weeks))

    same_weekdays = F.array(
        *[F.lag("amount", DAYS_PER_WEEK * n).over(window) for n in range(1, weeks + 1)]
    )
    # Only the warm-up needs all earlier days, so this list never outgrows the warm-up.
    first_days = F.collect_list(F.when(is_warming_up, F.col("amount"))).over(
        _preceding_days_window()
    )
    history = F.when(is_warming_up, first_days).otherwise(
        F.slice(same_weekdays, 1, history_days)
    )
    exact = F.when(
        day_idx >= least, sorted_quantile("history", settings.baseline_quantile)
    )
    baseline = F.col("exact_baseline").cast("double")
    return (
        daily.withColumn("history", F.sort_array(history))
        .withColumn("exact_baseline", exact)
        .withColumns(
            {
                "history_days": history_days,
                "baseline": baseline,
                "weekday_baseline": F.when(~is_warming_up, baseline),
                "is_low_raw": F.when(
                    F.col("amount") < F.col("exact_baseline"), 1
                ).otherwise(0),
            }
        )
        .drop("history", "exact_baseline")
    )


def with_low_spend_streaks(
    daily: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the baselines, yesterday's flag (`is_low`) and the run of low days up to yesterday."""
    after_break = F.when(F.col("is_low_raw") == 0, F.col("day_idx") + 1)
    run_start = F.coalesce(F.max(after_break).over(_preceding_days_window()), F.lit(0))
    return (
        with_baselines(daily, settings)
        .withColumn("low_spend_streak", F.col("day_idx") - run_start)
        .withColumn("is_low", F.least("low_spend_streak", F.lit(1)))
    )


def low_spend_rates(streaks: DataFrame) -> DataFrame:
    """The share of each ledger's days on which the flags and the streaks fire.

    A sound quartile baseline gives about 25% for the flags, and 6% and 1.5% for the two streaks.
    """
    streak = F.col("low_spend_streak")
    return streaks.groupBy("ledger_id").agg(
        F.count("*").alias("day_count"),
        F.avg("is_low_raw").alias("raw_rate"),
        F.avg("is_low").alias("shifted_rate"),
        F.avg((streak >= 2).cast("int")).alias("streak2_rate"),
        F.avg((streak >= 3).cast("int")).alias("streak3_rate"),
    )


def streak_status(streaks: DataFrame) -> DataFrame:
    """Each ledger's last day with its baseline and streak, and its longest streak ever."""
    current = ("amount", "baseline", "is_low_raw", "low_spend_streak")
    return streaks.groupBy("ledger_id").agg(
        F.max("day").alias("last_day"),
        F.count("*").alias("day_count"),
        *[F.max_by(name, "day").alias(name) for name in current],
        F.max("low_spend_streak").alias("longest_streak"),
    )


def with_features(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add all nine predictors, with the baselines and flags behind the streak."""
    streaks = with_low_spend_streaks(_with_cents(daily), settings)
    return with_calendar_features(with_lag_features(streaks), settings)


def model_rows(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The target and predictors of the days that have a baseline, renumbered by `idx` from 0."""
    idx = F.col("day_idx") - settings.baseline_min_days
    return features.filter(idx >= 0).select(
        "ledger_id", "day", idx.alias("idx"), "amount", *FEATURES.values()
    )


def append_next_day(daily: DataFrame) -> DataFrame:
    """Append to each series the day after its last, whose `amount` is still unknown (null)."""
    ahead = F.col("ahead")
    return (
        daily.withColumn("is_last", F.lead("day").over(ledger_day_window()).isNull())
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.col("is_last").cast("int")))
        )
        .select(
            "ledger_id",
            F.date_add("day", ahead).alias("day"),
            (F.col("day_idx") + ahead).alias("day_idx"),
            F.when(ahead == 0, F.col("amount")).alias("amount"),
        )
    )
