"""Monthly reports as one nested JSON record per ledger, for downstream rendering and delivery."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.close import MonthlyClose
from ledgerloom.plans.run import Run
from ledgerloom.session import run_concurrently
from ledgerloom.sources import files
from ledgerloom.sources.scratch import job_storage

REPORTS = "reports"

# Maps each report block, in display order, to its `MonthlyClose` stage and sort columns.
REPORT_BLOCKS = {
    "summary": ("balances", ["period_start"]),
    "advice": ("advice", ["seq"]),
    "ranking": ("top_categories", ["rank_no"]),
    "goals": ("new_goals", ["goal_no"]),
    "outlook": ("outlook", ["row_no"]),
    "overview": ("overview", ["period_start"]),
    "trend": ("trend_series", ["day"]),
    "errors": ("model_comparison", ["model_no"]),
    "coefficients": ("coefficient_ranking", ["chart_position"]),
    "heatmap": ("heatmap", ["category_a", "category_b"]),
    "patterns": ("pattern_shares", ["row_no"]),
}


def _collect_block(close: MonthlyClose, name: str) -> DataFrame:
    """Aggregate a block into one array of structs per ledger.

    The sort columns come first in each struct so that `sort_array` orders by them.
    """
    stage_name, sort_columns = REPORT_BLOCKS[name]
    df = getattr(close, stage_name)
    value_columns = [
        column for column in df.columns if column not in ("ledger_id", *sort_columns)
    ]
    items = F.sort_array(F.collect_list(F.struct(*sort_columns, *value_columns)))
    return df.groupBy("ledger_id").agg(items.alias(name))


def report_records(close: MonthlyClose) -> DataFrame:
    """Return one row per ledger with one column per block, null where the block is empty."""
    blocks = run_concurrently(
        close.run.spark,
        [partial(_collect_block, close, name) for name in REPORT_BLOCKS],
    )
    ledgers = close.analysis.ledgers.withColumn(
        "report_month", F.lit(f"{close.month:%Y-%m}")
    )
    return reduce(
        lambda records, block: records.join(block, "ledger_id", "left"), blocks, ledgers
    )


def write_reports(run: Run) -> DataFrame:
    """Overwrite `reports/<month>/` for the closed month and return the written records."""
    with job_storage(run.spark):
        close = MonthlyClose(run)
        records = report_records(close)
        path = files.join_path(run.output, REPORTS, f"{close.month:%Y-%m}")
        files.overwrite_writer(records).json(path, ignoreNullFields=True)
    return run.spark.read.json(path, records.schema, mode="FAILFAST")


def build_table_of_contents(records: DataFrame) -> DataFrame:
    """List each record's non-null blocks, numbered from 1, with their item counts."""

    def build_entry(name: str) -> Column:
        item_count = F.size(name).cast("bigint").alias("item_count")
        return F.when(
            F.col(name).isNotNull(),
            F.struct(F.lit(name).alias("block_name"), item_count),
        )

    entries = F.array_compact(F.array(*map(build_entry, REPORT_BLOCKS)))
    return records.select(
        "ledger_id", "report_month", F.posexplode(entries).alias("position", "entry")
    ).select(
        "ledger_id",
        (F.col("position") + 1).alias("block_no"),
        "entry.*",
        "report_month",
    )
