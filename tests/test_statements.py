"""Tests that query results match their DuckDB reference statements."""

from datetime import date

import pyarrow.compute as pc
import pytest

from ledgerloom.queries import statements
from tests.compare import assert_same_rows, connect_duckdb, run_reference_query


def test_sheet_import_applies_standard_cleaning(result, sample):
    sql = statements.statement("clean_transactions", ledger_rows="imported_cells")
    with connect_duckdb(sample) as connection:
        assert_same_rows(result("sheet_import"), connection.sql(sql).to_arrow_table())


def test_advice_matches_reference_ignoring_message(result, sample):
    codes = result("monthly_advice").drop_columns("message")
    assert_same_rows(codes, run_reference_query(sample, "monthly_advice_codes"))


def test_new_goals_match_reference_ignoring_description_and_display_flag(
    result, sample
):
    new_goals = result("monthly_goals").filter(pc.field("is_displayed").is_valid())
    targets = new_goals.drop_columns(["description", "is_displayed"])
    assert_same_rows(targets, run_reference_query(sample, "new_goal_targets"))


def test_goal_rotation_matches_reference_and_latest_monthly_close(result, sample):
    goals = result("monthly_goal_rotation")
    assert_same_rows(
        goals.drop_columns("is_displayed"),
        run_reference_query(sample, "rotating_goal_targets"),
    )
    july_goals = goals.filter(pc.field("goal_month") == date(2025, 7, 1))
    monthly_close_goals = result("monthly_goals").filter(
        pc.field("ledger_id").isin(july_goals["ledger_id"])
    )
    assert_same_rows(july_goals, monthly_close_goals.select(july_goals.column_names))


def test_goal_board_reports_progress_on_new_goals(result, sample):
    sql = statements.statement("stream_goal_progress", goal_rows="new_goal_targets")
    progress = result("goal_board").drop_columns(
        ["description", "category", "is_displayed"]
    )
    with connect_duckdb(sample) as connection:
        assert_same_rows(progress, connection.sql(sql).to_arrow_table())
