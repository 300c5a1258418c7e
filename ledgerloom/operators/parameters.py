"""Exponential smoothing of stored parameters, which limits the effect of an outlier month."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import vocabulary
from ledgerloom.functions import dates
from ledgerloom.functions.numeric import EXACT_NUMBER_TYPE, format_fixed_point
from ledgerloom.functions.parsing import parse_exact_number
from ledgerloom.functions.text import or_empty
from ledgerloom.operators import quantiles
from ledgerloom.operators.skew import repartition_by_size, spread
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.scratch import materialize
from ledgerloom.vocabulary import CALIBRATED_ON_PARAM

PARAM_DECIMALS = 1
NEW_PARAM_DESCRIPTION = "Maintained by the calibration job."

# Maps estimate columns to parameter names. Missing parameters are appended in this order.
PARAMETERS = {
    "threshold": vocabulary.THRESHOLD_PARAM,
    "level": vocabulary.LEVEL_PARAM,
    "drift": vocabulary.DRIFT_PARAM,
    "fold_change": vocabulary.WEEKDAY_RATIO_PARAM,
}
# Column with the original source sheet value of a row that a run wrote. Null in all other rows.
SOURCE_VALUE = "source_value"

_SMOOTHED_TYPE = f"decimal(18,{PARAM_DECIMALS})"


def blend(estimate: Column, stored: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the exact weighted mean, or `estimate` if `stored` is null, rounded half-even."""
    mean = estimate * F.lit(settings.smoothing) + stored * F.lit(1 - settings.smoothing)
    return F.bround(F.coalesce(mean, estimate), PARAM_DECIMALS).cast(_SMOOTHED_TYPE)


def _build_updates(
    estimates: DataFrame, param_names: Mapping[str, str], calibrated_on: date
) -> DataFrame:
    """Build one row per update, numbered by `seq`: an estimate in `fresh` or the date in `text`."""
    entries = [(name, F.col(column), None) for column, name in param_names.items()]
    entries.append((CALIBRATED_ON_PARAM, F.lit(None), f"{calibrated_on:%Y-%m-%d}"))
    update_structs = [
        F.struct(
            F.lit(seq).alias("seq"),
            F.lit(name).alias("name"),
            estimate.try_cast(EXACT_NUMBER_TYPE).alias("fresh"),
            F.lit(text).cast("string").alias("text"),
        )
        for seq, (name, estimate, text) in enumerate(entries)
    ]
    return estimates.select("ledger_id", F.inline(F.array(*update_structs))).filter(
        F.col("fresh").isNotNull() | F.col("text").isNotNull()
    )


def _apply_updates(
    param_rows: DataFrame,
    updates: DataFrame,
    param_names: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply each update to the last row named `param_names[seq]`, or append a row if none exists."""
    last_rows = [
        F.max(F.when(F.col("param_name") == name, F.col("row_no")))
        for name in param_names
    ]
    layouts = param_rows.groupBy("ledger_id").agg(
        F.max("row_no").alias("sheet_end"), F.array(*last_rows).alias("last_rows")
    )

    existing_row = F.col("last_rows")[F.col("seq")]
    seq_window = Window.partitionBy("ledger_id").orderBy("seq")
    new_row = F.coalesce("sheet_end", F.lit(0)) + F.count_if(
        existing_row.isNull()
    ).over(seq_window)
    keyed_updates = updates.join(layouts, "ledger_id", "left").withColumn(
        "row_no", F.coalesce(existing_row, new_row)
    )

    is_unchanged = F.col("name").isNull()
    is_inserted = F.col("is_stored").isNull()
    smoothed = blend(F.col("fresh"), parse_exact_number("param_value"), settings)
    new_value = F.coalesce("text", format_fixed_point(smoothed, PARAM_DECIMALS))
    output_cols = {
        "param_name": F.coalesce("name", "param_name"),
        "param_value": F.when(is_unchanged, F.col("param_value")).otherwise(new_value),
        "description": F.when(is_inserted, NEW_PARAM_DESCRIPTION).otherwise(
            F.col("description")
        ),
        "action": F.when(is_unchanged, "kept")
        .when(is_inserted, "inserted")
        .otherwise("updated"),
    }
    if SOURCE_VALUE in param_rows.columns:
        output_cols[SOURCE_VALUE] = F.coalesce(
            SOURCE_VALUE, F.when(~is_unchanged, or_empty("param_value"))
        )
    return (
        param_rows.withColumn("is_stored", F.lit(True))
        .join(keyed_updates, ["ledger_id", "row_no"], "full")
        .select(
            "ledger_id",
            "row_no",
            *[column.alias(name) for name, column in output_cols.items()],
        )
    )


def upsert_parameters(
    param_rows: DataFrame,
    estimates: DataFrame,
    param_names: Mapping[str, str],
    calibrated_on: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert smoothed estimates and the calibration date into the parameter sheets.

    `estimates` has one row per calibrated ledger, and `param_names` maps its columns to parameter
    names. Null estimates are skipped. The `action` column is `updated` for the last row with the
    exact name, `inserted` for a missing name appended to the sheet, and `kept` for all other rows.
    """
    updates = _build_updates(estimates, param_names, calibrated_on)
    return _apply_updates(
        param_rows, updates, [*param_names.values(), CALIBRATED_ON_PARAM], settings
    )


def set_parameter_values(param_rows: DataFrame, values: DataFrame) -> DataFrame:
    """Set the job-maintained parameters to their `param_value` in `values`, without smoothing."""
    param_names = [*PARAMETERS.values(), CALIBRATED_ON_PARAM]
    updates = values.select(
        "ledger_id",
        (F.array_position(F.lit(param_names), F.col("param_name")) - 1).alias("seq"),
        F.col("param_name").alias("name"),
        F.lit(None).cast(EXACT_NUMBER_TYPE).alias("fresh"),
        F.col("param_value").alias("text"),
    )
    return _apply_updates(param_rows, updates, param_names).drop("action")


def carry_forward_parameters(
    param_rows: DataFrame, previous_output: DataFrame
) -> DataFrame:
    """Merge unsynced values written by previous runs into the source parameter sheets.

    A sheet with the last run's calibration date is already synced and is left unchanged. In any
    other sheet, a cell that the owner has edited since that run takes precedence over the run's value.
    """
    param_name = F.col("param_name")
    sheet_value = or_empty("typed")
    sheet_values = (
        param_rows.filter(param_name.isin(*PARAMETERS.values(), CALIBRATED_ON_PARAM))
        .groupBy("ledger_id", param_name)
        .agg(F.max_by("param_value", "row_no").alias("typed"))
    )
    is_synced = F.bool_or(
        (param_name == CALIBRATED_ON_PARAM) & (sheet_value == F.col("param_value"))
    )
    unsynced_values = (
        previous_output.filter(F.col(SOURCE_VALUE).isNotNull())
        .join(sheet_values, ["ledger_id", "param_name"], "left")
        .withColumn("is_received", is_synced.over(Window.partitionBy("ledger_id")))
        .filter(~F.col("is_received") & (sheet_value == F.col(SOURCE_VALUE)))
    )
    return set_parameter_values(param_rows, unsynced_values)


def replay_thresholds(
    expenses: DataFrame, latest_sync: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the raw and smoothed thresholds for a run on the first of every month.

    Each run includes the expenses with an earlier `synced_at`, and the last run is the first one
    after `latest_sync`. Only the band histogram is replicated per run, not the expense rows.
    """

    def first_run_after(timestamp: Column | str) -> Column:
        return F.add_months(dates.month_start(timestamp), 1)

    run_keys = ["ledger_id", "run_date"]
    synced_expenses = expenses.filter(F.col("synced_at").isNotNull())
    synced_expenses = synced_expenses.withColumn(
        "first_run", first_run_after("synced_at")
    )
    repartitioned = repartition_by_size(synced_expenses, "first_run", "amount")
    counts = quantiles.count_amounts(repartitioned, ["ledger_id", "part", "first_run"])
    counts = materialize(counts.drop("part"))
    row_count = counts.count()
    band_increments = counts.groupBy("ledger_id", "first_run", "band").agg(
        F.sum("n").alias("n"), F.max("amount").alias("amount")
    )
    histogram = (
        spread(band_increments, "ledger_id", row_count=row_count)
        .withColumn("last_run", first_run_after(latest_sync))
        .withColumn(
            "run_date",
            F.explode(F.sequence("first_run", "last_run", F.expr("interval 1 month"))),
        )
    )
    bands = quantiles.find_quantile_bands(histogram, run_keys, settings.event_quantile)
    is_synced_before_run = F.col("first_run") <= F.col("run_date")
    amounts = spread(counts, "ledger_id", "band", row_count=row_count)
    candidates = amounts.join(bands, ["ledger_id", "band"]).filter(is_synced_before_run)
    quantile_history = F.collect_list("quantile").over(
        Window.partitionBy("ledger_id").orderBy("run_date")
    )
    smoothed = F.aggregate(
        "so_far",
        F.lit(None).cast(_SMOOTHED_TYPE),
        lambda acc, estimate: blend(estimate, acc, settings),
    )
    return (
        quantiles.interpolate_quantile(candidates, run_keys)
        .withColumn("so_far", quantile_history)
        .select(
            *run_keys,
            F.col("value_count").alias("expense_count"),
            F.col("quantile").cast("double").alias("raw_threshold"),
            smoothed.cast("double").alias("smoothed_threshold"),
        )
    )
