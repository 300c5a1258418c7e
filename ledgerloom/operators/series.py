"""Gap-filled time series per ledger, so that row offsets correspond to time offsets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ledger_day_window() -> WindowSpec:
    """Return a window partitioned by ledger and ordered by day."""
    return Window.partitionBy("ledger_id").orderBy("day")


def fill_gaps(
    df: DataFrame, period_col: str, unit: str, fill_values: Mapping[str, Column]
) -> DataFrame:
    """Add the missing periods between each ledger's first (`series_start`) and last row.

    `df` has one row per ledger and date in `period_col`; `unit` is `day` or `month`. Added rows take
    their values from `fill_values` and are null in other columns. Each row is exploded over the gap
    that follows it, which avoids a join to a calendar table.
    """
    step = F.expr(f"interval 1 {unit}")
    period_window = Window.partitionBy("ledger_id").orderBy(period_col)
    bounds = {
        "series_start": F.first_value(period_col).over(period_window),
        "gap_end": F.coalesce(
            F.lead(period_col).over(period_window) - step, F.col(period_col)
        ),
    }
    is_original_row = F.col("filled_period") == F.col(period_col)
    value_cols = [
        F.when(is_original_row, F.col(name))
        .otherwise(fill_values.get(name))
        .alias(name)
        for name in df.columns
        if name not in ("ledger_id", period_col)
    ]
    return (
        df.withColumns(bounds)
        .withColumn("filled_period", F.explode(F.sequence(period_col, "gap_end", step)))
        .select(
            "ledger_id",
            F.col("filled_period").alias(period_col),
            "series_start",
            *value_cols,
        )
    )


def collect_days(daily: DataFrame, *columns: Column | str) -> DataFrame:
    """Collect `day` and the given columns into a date-sorted `days` array, one row per ledger."""
    sorted_days = F.sort_array(F.collect_list(F.struct("day", *columns)))
    return daily.groupBy("ledger_id").agg(sorted_days.alias("days"))
