"""Tests for smoothing new estimates and upserting them into the parameter sheets."""

from datetime import date

import pytest
from ledgerloom.operators import parameters
from ledgerloom.sources import tables
from ledgerloom.vocabulary import CALIBRATED_ON_PARAM
from tests.builders import sheet, values
from tests.compare import select


def test_upsert_updates_inserts_and_preserves_parameters(spark):
    existing_rows = [
        (1, 2, "a", "1", "earlier twin"),
        (1, 5, "a", "100", None),
        (1, 6, "b", "abc", "junk"),
        (1, 9, "own", "x", "the owner's"),
        (2, 1, "a", "1.5", ""),
        (2, 2, "b", "7", ""),
        (2, 3, CALIBRATED_ON_PARAM, None, ""),
        (4, 1, "a", "3", "not calibrated"),
    ]
    estimates_df = spark.createDataFrame(
        [(1, 200.0, 200.0), (2, 2.0, None), (3, float("inf"), -0.04)],
        "ledger_id bigint, first double, second double",
    )
    column_to_param = {"first": "a", "second": "b"}
    merged_df = parameters.upsert_parameters(
        sheet(spark, tables.PARAM_ROWS, existing_rows),
        estimates_df,
        column_to_param,
        date(2025, 7, 3),
    )
    default_description = parameters.NEW_PARAM_DESCRIPTION
    assert values(merged_df, *merged_df.columns) == [
        (1, 2, "a", "1", "earlier twin", "kept"),
        (1, 5, "a", "130.0", None, "updated"),
        (1, 6, "b", "200.0", "junk", "updated"),
        (1, 9, "own", "x", "the owner's", "kept"),
        (1, 10, CALIBRATED_ON_PARAM, "2025-07-03", default_description, "inserted"),
        (2, 1, "a", "1.6", "", "updated"),
        (2, 2, "b", "7", "", "kept"),
        (2, 3, CALIBRATED_ON_PARAM, "2025-07-03", "", "updated"),
        (3, 1, "b", "0.0", default_description, "inserted"),
        (3, 2, CALIBRATED_ON_PARAM, "2025-07-03", default_description, "inserted"),
        (4, 1, "a", "3", "not calibrated", "kept"),
    ]
