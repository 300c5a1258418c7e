"""Parsers for the stored sheets: parameters, metrics, diagnostics and the one-year outlook.

Owners edit these sheets by hand, so keys may be duplicated and values may be malformed. Parsing
never raises on a bad cell; unparseable values become null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import vocabulary
from ledgerloom.functions.parsing import parse_exact_number, parse_number
from ledgerloom.functions.text import or_empty, trimmed
from ledgerloom.operators.forecasting import compare_models
from ledgerloom.operators.skew import (
    position_block,
    rank_in_ledger,
    exclusive_running_total,
)
from ledgerloom.settings import DEFAULTS, Settings

TITLE_OPEN, TITLE_CLOSE = "【", "】"


def parse_key_values(sheet: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Parse a key-value sheet into `entry_name`, `value_text` and `value_num`.

    Rows with an empty key or a null value are skipped. Duplicate keys keep their last value.
    """
    return (
        sheet.filter((F.col(key_col) != "") & F.col(value_col).isNotNull())
        .groupBy("ledger_id", F.col(key_col).alias("entry_name"))
        .agg(F.max_by(value_col, "row_no").alias("value_text"))
        .withColumn("value_num", parse_number("value_text"))
    )


def _last_entry_value(key_col: str, value_col: str, key: str) -> Column:
    is_match = (F.col(key_col) == key) & F.col(value_col).isNotNull()
    return F.max_by(value_col, F.when(is_match, F.col("row_no")))


def pivot_params(param_rows: DataFrame, **aliases: str) -> DataFrame:
    """Pivot the parameters, given as `column=parameter name`, to one row per ledger with any."""
    aggs = [
        _last_entry_value("param_name", "param_value", key).alias(col)
        for col, key in aliases.items()
    ]
    matching_rows = param_rows.filter(F.col("param_name").isin(*aliases.values()))
    return matching_rows.groupBy("ledger_id").agg(*aggs)


def pivot_metrics(metric_rows: DataFrame) -> DataFrame:
    """Pivot to one row per ledger with a string column per metric, null if it is missing."""
    aliases = vocabulary.METRICS
    aggs = [
        _last_entry_value("metric", "metric_value", key).alias(col)
        for col, key in aliases.items()
    ]
    return metric_rows.groupBy("ledger_id").agg(*aggs)


def parse_stored_thresholds(param_rows: DataFrame) -> DataFrame:
    """Return each ledger's stored large-event `threshold`, dropping non-numeric values."""
    return (
        pivot_params(param_rows, threshold=vocabulary.THRESHOLD_PARAM)
        .withColumn("threshold", parse_number("threshold"))
        .filter(F.col("threshold").isNotNull())
    )


def model_comparison(metric_rows: DataFrame) -> DataFrame:
    """Return each forecaster's stored MAE (0 if unparseable) and flag the stored best model."""
    mae_cols = [f"mae_{forecaster}" for forecaster in vocabulary.FORECASTERS]
    parsed_maes = {
        name: F.coalesce(parse_number(name), F.lit(0.0)) for name in mae_cols
    }
    return compare_models(pivot_metrics(metric_rows).withColumns(parsed_maes))


def filter_diagnostic_section(
    diagnostic_rows: DataFrame, section_name: str
) -> DataFrame:
    """Filter the diagnostics sheet to the rows of one section."""
    return diagnostic_rows.filter(F.col("section_name") == section_name)


def parse_diagnostic_entries(diagnostic_rows: DataFrame) -> DataFrame:
    """Parse all known sections into `value_text` and `value_num`; `22.8%` parses as 22.8."""
    value_num = parse_number(F.regexp_replace("item_value", r"(?U)%\s*\z", ""))
    return diagnostic_rows.filter(
        F.col("section_name").isin(*vocabulary.SECTIONS)
    ).select(
        "ledger_id",
        "row_no",
        "section_name",
        or_empty("item").alias("item"),
        F.col("item_value").alias("value_text"),
        value_num.alias("value_num"),
        or_empty("note").alias("note"),
    )


def _parse_coefficients(diagnostic_rows: DataFrame) -> DataFrame:
    return filter_diagnostic_section(
        diagnostic_rows, vocabulary.COEFFICIENT_SECTION
    ).select(
        "ledger_id",
        "row_no",
        or_empty("item").alias("feature"),
        parse_number("item_value").alias("coef"),
        parse_exact_number("item_value").alias("exact_coef"),
    )


def coefficient_ranking(diagnostic_rows: DataFrame) -> DataFrame:
    """Rank the stored coefficients in chart order: ascending, with unparseable values last."""
    coef = F.col("coef")
    ranked = rank_in_ledger(
        _parse_coefficients(diagnostic_rows), coef, "row_no", "chart_position"
    )
    is_negative = F.coalesce(coef < 0, F.lit(False)).alias("is_negative")
    return ranked.select(
        "ledger_id", "row_no", "feature", coef, "chart_position", is_negative
    )


def weekend_coefficient_ratios(
    diagnostic_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the `ratio` of the weekend coefficient to the `runner_up`, by absolute value.

    `is_low` flags a low ratio, which means that the weekday/weekend split no longer describes the
    ledger well. If the weekend coefficient is not the largest, or the runner-up is zero, `ratio`
    is null and `is_low` is false.
    """
    abs_coef = F.abs("coef").alias("size")
    rank_window = Window.partitionBy("ledger_id").orderBy(
        abs_coef.desc_nulls_last(), "row_no"
    )
    entry = F.struct("feature", abs_coef, F.abs("exact_coef").alias("exact_size"))
    first, second = F.col("first"), F.col("second")
    is_low = first["exact_size"] < second["exact_size"] * F.lit(
        settings.min_weekend_lead
    )
    top_two = (
        _parse_coefficients(diagnostic_rows)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .groupBy("ledger_id")
        .agg(
            F.max(F.when(F.col("place") == 1, entry)).alias("first"),
            F.max(F.when(F.col("place") == 2, entry)).alias("second"),
        )
        .filter((first["feature"] == vocabulary.WEEKEND_FEATURE) & (second["size"] > 0))
    )
    ledgers = diagnostic_rows.select("ledger_id").distinct()
    return ledgers.join(top_two, "ledger_id", "left").select(
        "ledger_id",
        second["feature"].alias("runner_up"),
        (first["size"] / second["size"]).alias("ratio"),
        F.coalesce(is_low, F.lit(False)).alias("is_low"),
    )


def outlook_sections(outlook_rows: DataFrame) -> DataFrame:
    """Assign each labelled outlook row to the preceding `【title】`, and flag negative values.

    `section_no` numbers the titles from 1. Rows are sorted only within their block; aggregates
    over the preceding blocks supply each block's initial section number and title.
    """
    label = F.col("row_label")
    keys = ["ledger_id", "block"]
    is_title = label.startswith(TITLE_OPEN) & label.endswith(TITLE_CLOSE)
    trimmed_cols = {
        name: trimmed(name) for name in ("row_label", "row_value", "description")
    }
    labelled_rows = (
        outlook_rows.withColumns(trimmed_cols | {"block": position_block()})
        .filter(label != "")
        .withColumn(
            "opens", F.when(is_title, F.btrim(label, F.lit(TITLE_OPEN + TITLE_CLOSE)))
        )
    )

    block_stats = labelled_rows.groupBy(*keys).agg(
        F.count("opens").alias("titles"),
        F.max_by("opens", F.when(is_title, F.col("row_no"))).alias("last_title"),
    )
    preceding_window = Window.partitionBy("ledger_id").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_stats.select(
        *keys,
        exclusive_running_total("titles", ["ledger_id"], "block").alias(
            "titles_before"
        ),
        F.last("last_title", ignorenulls=True)
        .over(preceding_window)
        .alias("title_before"),
    )

    block_window = Window.partitionBy(*keys).orderBy("row_no")
    section_no = (F.col("titles_before") + F.count("opens").over(block_window)).cast(
        "int"
    )
    title = F.coalesce(
        F.last("opens", ignorenulls=True).over(block_window), "title_before"
    )
    return (
        labelled_rows.join(block_offsets, keys)
        .withColumns({"section_no": section_no, "title": title})
        .filter(F.col("opens").isNull() & (F.col("section_no") > 0))
        .select("ledger_id", "row_no", "section_no", "title", *trimmed_cols)
        .withColumn("is_negative", F.col("row_value").startswith("-"))
    )
