"""Parsing of worksheets ingested as rows of cells, where the header varies by ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import count_occurrences
from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.operators.skew import join_ledger_facts
from ledgerloom.vocabulary import SHEET_COLUMNS


def header_aggregates() -> list[Column]:
    """Return aggregates for a sheet's first row: its cells (`header`) and `header_row_no`."""
    return [
        F.min_by("cells", "row_no").alias("header"),
        F.min("row_no").alias("header_row_no"),
    ]


def resolve_sheet_headers(grids: DataFrame) -> DataFrame:
    """Locate the four transaction columns in each sheet's header and add the result to every row.

    `positions` holds their zero-based indices. A sheet `is_valid` if it has neither
    `missing_columns` nor duplicate columns (`doubled_columns`).
    """
    required_cols = F.lit(list(SHEET_COLUMNS))
    missing_cols = F.filter(
        required_cols, lambda name: count_occurrences("header", name) == 0
    )
    duplicate_cols = F.filter(
        required_cols, lambda name: count_occurrences("header", name) > 1
    )
    positions = F.transform(
        required_cols, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    layouts = (
        grids.groupBy("ledger_id")
        .agg(*header_aggregates())
        .withColumns(
            {
                "positions": positions,
                "missing_columns": missing_cols,
                "doubled_columns": duplicate_cols,
            }
        )
        .withColumn(
            "is_valid", F.size("missing_columns") + F.size("doubled_columns") == 0
        )
        .drop("header")
    )
    return join_ledger_facts(grids, layouts)


def extract_valid_transactions(resolved_rows: DataFrame) -> DataFrame:
    """Parse the rows below each valid header into cleaned transactions."""
    cells = {
        column: F.get("cells", F.col("positions")[index])
        for index, column in enumerate(SHEET_COLUMNS.values())
    }
    data_rows = resolved_rows.filter(
        F.col("is_valid") & (F.col("row_no") > F.col("header_row_no"))
    )
    return clean_transactions(data_rows.withColumns(cells))


def extract_quarantined_rows(resolved_rows: DataFrame) -> DataFrame:
    """Return all raw rows of sheets with an invalid header, with the missing and duplicate columns."""
    return resolved_rows.filter(~F.col("is_valid")).select(
        "ledger_id", "row_no", "cells", "missing_columns", "doubled_columns"
    )
