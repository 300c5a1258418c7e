"""Format calibration results as workbook sheets."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import vocabulary
from ledgerloom.functions.dates import local_timestamp_lit
from ledgerloom.functions.numeric import format_fixed_point, round_half_even
from ledgerloom.operators import correlations
from ledgerloom.operators.patterns import summarize_clusters
from ledgerloom.operators.sheets import pivot_metrics
from ledgerloom.settings import DEFAULTS, Settings

# Metric sheet rows managed by calibration. Rows outside this range are maintained manually.
FIRST_METRIC_ROW, LAST_METRIC_ROW = 3, 30

# Decimal places reported for each numeric metric and each diagnostics section.
METRIC_DECIMALS = {
    "mae_ewma": 1,
    "mae_median": 1,
    "mae_ridge": 1,
    "monthly_rate": 2,
    "tail_shape": 3,
    "expected_size": 0,
    "silhouette": 3,
}
SECTION_DECIMALS = {
    vocabulary.HEALTH_SECTION: 1,
    vocabulary.COEFFICIENT_SECTION: 1,
    vocabulary.SAME_DAY_SECTION: 3,
    vocabulary.LAGGED_SECTION: 3,
}


def _format_rounded(value: Column | str, decimals: int) -> Column:
    return format_fixed_point(round_half_even(value, decimals), decimals)


def build_headline_metrics(
    ledgers: DataFrame,
    scores: DataFrame,
    importance: DataFrame,
    rates: DataFrame,
    event_sizes: DataFrame,
    best_clusterings: DataFrame,
) -> DataFrame:
    """Return each ledger's ten metrics, rounded for reporting; null where data is insufficient."""
    metric_dfs = [
        scores,
        importance.filter(F.col("abs_rank") == 1).select(
            "ledger_id", F.col("feature").alias("top_feature")
        ),
        rates.select("ledger_id", "monthly_rate"),
        event_sizes.select(
            "ledger_id", F.col("shape").alias("tail_shape"), "expected_size"
        ),
        best_clusterings.select(
            "ledger_id", F.col("k").alias("cluster_k"), "silhouette"
        ),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "ledger_id", "left"), metric_dfs, ledgers
    )
    rounded = {
        name: round_half_even(name, places) for name, places in METRIC_DECIMALS.items()
    }
    return joined.withColumns(rounded).select("ledger_id", *vocabulary.METRICS)


def build_metric_sheets(
    metric_rows: DataFrame, metrics: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the metric sheets, replacing calibration-managed rows with new metrics (`is_new`)."""

    def format_metric(column: str) -> Column:
        if column in METRIC_DECIMALS:
            return format_fixed_point(F.col(column), METRIC_DECIMALS[column])
        return F.col(column).cast("string")

    rows = [
        F.struct(
            F.lit(row_no).cast("bigint").alias("row_no"),
            F.lit(name).alias("metric"),
            format_metric(column).alias("metric_value"),
        )
        for row_no, (column, name) in enumerate(
            vocabulary.METRICS.items(), FIRST_METRIC_ROW
        )
    ]
    new_rows = metrics.select("ledger_id", F.inline(F.array(*rows))).withColumns(
        {"updated_at": F.lit(f"{as_of:%Y-%m-%d %H:%M:%S}"), "is_new": F.lit(True)}
    )
    return replace_metrics(metric_rows, new_rows)


def is_calibrated_metric() -> Column:
    """Return whether a metric sheet row is in the range managed by calibration."""
    return F.col("row_no").between(FIRST_METRIC_ROW, LAST_METRIC_ROW)


def replace_metrics(metric_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Overwrite all calibration-managed rows of the ledgers in `new_rows`, keeping other rows."""
    is_managed = is_calibrated_metric()
    updated_ledgers = new_rows.filter(F.col("row_no") == FIRST_METRIC_ROW)
    unmatched_rows = metric_rows.filter(is_managed).join(
        updated_ledgers, "ledger_id", "left_anti"
    )
    unchanged_rows = metric_rows.filter(~is_managed).unionByName(unmatched_rows)
    return new_rows.unionByName(unchanged_rows.withColumn("is_new", F.lit(False)))


def extract_new_metrics(sheets: DataFrame) -> DataFrame:
    """Pivot the new rows from `build_metric_sheets` back to the `build_headline_metrics` schema."""
    numeric_cols = {name: F.col(name).cast("double") for name in METRIC_DECIMALS}
    numeric_cols["cluster_k"] = F.col("cluster_k").cast("int")
    return pivot_metrics(sheets.filter(F.col("is_new"))).withColumns(numeric_cols)


def build_pattern_grids(centroids: DataFrame) -> DataFrame:
    """Format the day-pattern model as sheet rows: header, clusters, a blank row and the scaler.

    Centroids are in currency units so that the ledger's owner can read them. The scaler is
    included because scoring a day on unscaled amounts would assign it to the wrong cluster.
    """
    cell = F.struct(
        "category",
        _format_rounded("centre", 0).alias("centre"),
        _format_rounded("mean", 2).alias("mean"),
        _format_rounded("scale", 2).alias("scale"),
    )
    clusters = summarize_clusters(
        centroids, F.sort_array(F.collect_list(cell)).alias("by_category")
    )

    def build_row(row_no: Column, prefix: list[Column | str], values: Column) -> Column:
        cells = F.concat(
            F.array(*[F.lit(item).cast("string") for item in prefix]), values
        )
        return F.struct(row_no.cast("bigint").alias("row_no"), cells.alias("cells"))

    k = F.col("k")
    cluster_no = F.col("cluster_no")
    cells = F.col("by_category")
    summary_cols = [
        cluster_no,
        F.col("cluster_name"),
        F.col("day_count"),
        _format_rounded(F.col("day_share") * 100, 1),
        _format_rounded("mean_total", 0),
    ]
    rows = F.array(
        build_row(cluster_no + 2, summary_cols, cells["centre"]),
        build_row(F.lit(1), list(vocabulary.PATTERN_HEADER), cells["category"]),
        build_row(
            k + 2, [""] * len(summary_cols), F.array_repeat(F.lit(""), F.size(cells))
        ),
        build_row(k + 3, [vocabulary.SCALER_MEAN, "mean", "", "", ""], cells["mean"]),
        build_row(
            k + 4,
            [vocabulary.SCALER_STD, "standard deviation", "", "", ""],
            cells["scale"],
        ),
    )
    # Each cluster emits its own row; cluster 0 also emits the shared header, blank and scaler rows.
    output_rows = F.when(cluster_no == 0, F.col("rows")).otherwise(
        F.slice("rows", 1, 1)
    )
    return clusters.withColumn("rows", rows).select("ledger_id", F.inline(output_rows))


def _build_section(
    name: str,
    rows: DataFrame,
    order_col: str,
    item: Column,
    value: Column,
    note: Column,
) -> DataFrame:
    return rows.select(
        "ledger_id",
        F.lit(vocabulary.SECTIONS.index(name)).alias("section_no"),
        F.col(order_col).alias("item_no"),
        F.lit(name).alias("section_name"),
        item.alias("item"),
        round_half_even(value, SECTION_DECIMALS[name]).alias("item_value"),
        note.alias("note"),
    )


def _build_health_section(rates: DataFrame) -> DataFrame:
    checks = [
        F.struct(
            F.col(column).alias("rate"),
            F.lit(item).alias("item"),
            F.lit(note).alias("note"),
        )
        for column, item, note in vocabulary.HEALTH_ITEMS
    ]
    rows = rates.select(
        "ledger_id", F.posexplode(F.array(*checks)).alias("position", "check")
    )
    item = F.col("check.item")
    percent = F.col("check.rate") * 100
    note = F.col("check.note")
    return _build_section(
        vocabulary.HEALTH_SECTION, rows, "position", item, percent, note
    )


def _build_coefficient_section(importance: DataFrame) -> DataFrame:
    item, coef = F.col("feature"), F.col("coef")
    note = F.when(F.col("is_positive"), vocabulary.POSITIVE).otherwise(
        vocabulary.NEGATIVE
    )
    return _build_section(
        vocabulary.COEFFICIENT_SECTION, importance, "abs_rank", item, coef, note
    )


def _build_same_day_section(pairs: DataFrame) -> DataFrame:
    item = correlations.same_day_label()
    return _build_section(
        vocabulary.SAME_DAY_SECTION, pairs, "rank_no", item, F.col("r"), F.lit("")
    )


def _build_lagged_section(pairs: DataFrame, settings: Settings) -> DataFrame:
    significance_label = F.when(
        F.col("is_significant"), f"p<{settings.significance}"
    ).otherwise(vocabulary.NOT_SIGNIFICANT)
    item = correlations.lagged_label()
    note = F.format_string(
        "p=%s, %s", _format_rounded("p_value", 3), significance_label
    )
    return _build_section(
        vocabulary.LAGGED_SECTION, pairs, "rank_no", item, F.col("r"), note
    )


def diagnostics(
    rates: DataFrame,
    importance: DataFrame,
    top_same_day: DataFrame,
    top_lagged: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Union health rates, coefficients and category correlations, numbered by `seq` per ledger."""
    seq_window = Window.partitionBy("ledger_id").orderBy("section_no", "item_no")
    return (
        _build_health_section(rates)
        .unionByName(_build_coefficient_section(importance))
        .unionByName(_build_same_day_section(top_same_day))
        .unionByName(_build_lagged_section(top_lagged, settings))
        .select(
            "ledger_id",
            F.row_number().over(seq_window).alias("seq"),
            "section_name",
            "item",
            "item_value",
            "note",
            local_timestamp_lit(as_of).alias("updated_at"),
        )
    )


def build_diagnostic_sheets(diagnostic_rows: DataFrame) -> DataFrame:
    """Format the output of `diagnostics` as sheet text, reserving row 1 for the header."""
    section = F.col("section_name")
    value = F.col("item_value")
    formatted_value = F.coalesce(
        *[
            F.when(section == name, format_fixed_point(value, n))
            for name, n in SECTION_DECIMALS.items()
        ]
    )
    unit = F.when(section == vocabulary.HEALTH_SECTION, "%").otherwise("")
    return diagnostic_rows.select(
        "ledger_id",
        (F.col("seq") + 1).cast("bigint").alias("row_no"),
        section,
        "item",
        F.concat(formatted_value, unit).alias("item_value"),
        "note",
        F.col("updated_at").cast("string"),
    )
