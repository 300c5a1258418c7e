"""Change detection for calibrated sheets: distinguish owner edits from stale values.

Calibration records a digest of every entry in the sheets. A later run compares the sheets with that
baseline and performs a three-way merge:

- A sheet with a row carrying the calibration timestamp already has the results and is kept as is.
- In any other sheet, entries inserted, updated or deleted since then are edits and take precedence.
- All other entries take their calibrated values.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import or_empty
from ledgerloom.operators.exports import is_calibrated_metric
from ledgerloom.sources.tables import (
    CENTROID_ROWS,
    DIAGNOSTIC_ROWS,
    METRIC_ROWS,
    InputTable,
)

_ENTRY_KEYS = ["ledger_id", "entry"]


class _SheetLayout(NamedTuple):
    """Key columns (`names`) and value columns (`content`) of a sheet's entries."""

    names: tuple[str, ...]
    content: tuple[str, ...]

    @property
    def entry(self) -> Column:
        return F.xxhash64("ledger_id", *map(or_empty, self.names))


# Centroids are only valid with their own model's header and scaler, so the whole grid is one entry.
_SHEET_LAYOUTS = {
    METRIC_ROWS: _SheetLayout(("metric",), ("metric_value",)),
    CENTROID_ROWS: _SheetLayout((), ("row_no", "cells")),
    DIAGNOSTIC_ROWS: _SheetLayout(("section_name", "item"), ("item_value", "note")),
}
CALIBRATED_SHEETS = tuple(_SHEET_LAYOUTS)


def _is_calibrated(table: InputTable) -> Column:
    return is_calibrated_metric() if table == METRIC_ROWS else F.lit(True)


def compute_entry_digests(sheets: dict[InputTable, DataFrame]) -> DataFrame:
    """Compute a `digest` per `sheet`, ledger and `entry` for rows that calibration would replace."""

    def hash_rows(table: InputTable, df: DataFrame) -> DataFrame:
        layout = _SHEET_LAYOUTS[table]
        content_hash = F.xxhash64(F.to_json(F.struct(*layout.content))).cast(
            "decimal(20)"
        )
        return df.filter(_is_calibrated(table)).select(
            F.lit(table.name), "ledger_id", layout.entry, content_hash
        )

    hashes_df = reduce(DataFrame.union, map(hash_rows, sheets, sheets.values()))
    grouped = hashes_df.toDF("sheet", *_ENTRY_KEYS, "digest").groupBy(
        "sheet", *_ENTRY_KEYS
    )
    return grouped.agg(F.sum("digest").alias("digest"))


def _find_edited_entries(
    table: InputTable, current_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    previous_df = baseline_df.filter(F.col("sheet") == table.name).withColumnRenamed(
        "digest", "before"
    )
    joined_df = compute_entry_digests({table: current_df}).join(
        previous_df, _ENTRY_KEYS, "full"
    )
    return joined_df.filter(~F.col("digest").eqNullSafe(F.col("before"))).select(
        _ENTRY_KEYS
    )


def merge_edits(
    table: InputTable,
    current_df: DataFrame,
    results_df: DataFrame,
    ledgers_df: DataFrame,
    baseline_df: DataFrame,
) -> DataFrame:
    """Merge the owners' sheets in `current_df` with the calibration results in `results_df`.

    `ledgers_df` lists the calibrated ledgers, with or without results, and `baseline_df` holds the
    output of `compute_entry_digests` at calibration time. Other ledgers' sheets and manually
    maintained metric rows are unchanged. If a sheet has both edits and results, the edited rows are
    placed after the results.
    """
    columns = table.schema.names
    entry_key = _SHEET_LAYOUTS[table].entry
    managed_df = current_df.filter(_is_calibrated(table))
    if "updated_at" in columns:
        synced_df = managed_df.join(
            results_df, ["ledger_id", "updated_at"], "left_semi"
        )
        ledgers_df = ledgers_df.join(
            synced_df.select("ledger_id").distinct(), "ledger_id", "left_anti"
        )
    edited_keys_df = _find_edited_entries(table, current_df, baseline_df)

    def filter_pending_rows(df: DataFrame, how: str) -> DataFrame:
        df = df.join(ledgers_df, "ledger_id", "left_semi")
        return df.withColumn("entry", entry_key).join(edited_keys_df, _ENTRY_KEYS, how)

    unedited_df = filter_pending_rows(results_df, "left_anti")
    max_row_df = unedited_df.groupBy("ledger_id").agg(F.max("row_no").alias("end"))
    shifted_row_no = F.col("row_no") + F.coalesce("end", F.lit(0))
    parts = [
        current_df.filter(~_is_calibrated(table)),
        managed_df.join(ledgers_df, "ledger_id", "left_anti"),
        unedited_df,
        filter_pending_rows(managed_df, "left_semi")
        .join(max_row_df, "ledger_id", "left")
        .withColumn("row_no", shifted_row_no),
    ]
    return reduce(DataFrame.union, (part.select(columns) for part in parts))
