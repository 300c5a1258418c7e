"""Tests for business rules, with hand-calculated expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom import vocabulary
from ledgerloom.operators import (
    cleaning,
    correlations,
    goals,
    parameters,
    sheets,
    stored_model,
)
from ledgerloom.operators.categories import aggregate_category_days
from ledgerloom.plans.analysis import Analysis, SharedAnalysis
from ledgerloom.sources import tables
from ledgerloom.vocabulary import (
    BALANCE_GOAL,
    CATEGORY_GOAL,
    EVENT_GOAL,
    EXPENSE,
    INCOME,
    THRESHOLD_PARAM,
)
from tests.builders import day, expenses, make_category_matrix, money, sheet, values


def make_synced_transactions(spark, rows):
    """Build transactions from (ledger_id, date, amount, synced_at) tuples."""
    raw_rows = [
        (row[0], n, row[1], EXPENSE, "meals", *row[2:]) for n, row in enumerate(rows)
    ]
    return cleaning.parse_rows(
        sheet(spark, tables.SYNCED_LEDGER_ROWS, raw_rows), "synced_at"
    )


def test_outlook_rows_are_assigned_to_preceding_section_title(spark):
    labels = ["stray", " 【A】", "cash", "", "【empty】", "【A】", "debt", "【unclosed"]
    cells = [(label, " -$5" if label == "debt" else "$5") for label in labels]
    rows = [(1, n * 50_000, *pair) for n, pair in enumerate(cells)]
    actual = sheets.outlook_sections(sheet(spark, tables.OUTLOOK_ROWS, rows))
    assert values(actual, "section_no", "title", "row_label", "is_negative") == [
        (1, "A", "cash", False),
        (3, "A", "debt", True),
        (3, "A", "【unclosed", False),
    ]


def test_weekend_coefficient_ratio_at_threshold_is_not_low(spark):
    pairs = [("30", "-20"), ("29.9", "-20"), ("0.3", "0.2"), ("10", "-20"), ("30", "0")]
    rows = [
        (n, row_no, vocabulary.COEFFICIENT_SECTION, feature, pair[row_no])
        for n, pair in enumerate(pairs)
        for row_no, feature in enumerate([vocabulary.WEEKEND_FEATURE, "other"])
    ]
    ratios_df = sheets.weekend_coefficient_ratios(
        sheet(spark, tables.DIAGNOSTIC_ROWS, rows)
    )
    _, ratios, alerts = zip(*values(ratios_df, "ledger_id", "ratio", "is_low"))
    assert ratios == pytest.approx((1.5, 1.495, 1.5, None, None))
    assert alerts == (False, True, False, False, False)


def test_key_values_keep_latest_value_and_parse_invalid_numbers_as_null(spark):
    cells = [
        ("a", "1"),
        ("a", " 2.5 "),
        ("a", None),
        ("", "3"),
        ("b", "1,250.0"),
        ("c", "3d"),
    ]
    params_df = sheet(
        spark, tables.PARAM_ROWS, [(1, n, *pair) for n, pair in enumerate(cells)]
    )
    entries = sheets.parse_key_values(params_df, "param_name", "param_value")
    assert values(entries, "entry_name", "value_num") == [
        ("a", 2.5),
        ("b", None),
        ("c", None),
    ]


def test_diagnostics_parse_percentages_and_skip_unknown_sections(spark):
    section = vocabulary.HEALTH_SECTION
    rows = [
        (1, 1, section, "rate", "22.8%"),
        (1, 2, section, "junk", "#REF!"),
        (1, 3, "?", "x"),
    ]
    entries = sheets.parse_diagnostic_entries(
        sheet(spark, tables.DIAGNOSTIC_ROWS, rows)
    )
    assert values(entries, "item", "value_num") == [("junk", None), ("rate", 22.8)]


def test_unparseable_rows_report_failure_reason(spark):
    cells = [
        ("2025/3/7", "NT$5"),
        ("2025-02-30", "5"),
        ("2025-03-07", "(260)"),
        (None, None),
    ]
    rows = [
        (1, n, date_text, "", "", amount) for n, (date_text, amount) in enumerate(cells)
    ]
    invalid_df = cleaning.unreadable_rows(sheet(spark, tables.LEDGER_ROWS, rows))
    assert values(invalid_df, "row_no", "reason") == [
        (1, "unreadable date"),
        (2, "unreadable amount"),
        (3, "unreadable amount, unreadable date"),
    ]


@pytest.mark.parametrize("kind", [Analysis, SharedAnalysis])
def test_event_rates_use_whole_days_and_minimum_span_of_one_month(spark, kind):
    rows = [(1, "2025-01-01 23:00", "10"), (1, "2025-01-02 01:00", "99")]
    rows += [
        (2, "2025-01-01", "10"),
        (2, "2025-03-02", "99"),
        (3, "", "1"),
        (3, "", "2"),
    ]
    rates = kind(make_synced_transactions(spark, rows)).event_rates
    assert values(rates, *rates.columns) == [
        (1, 1, 0, 1.0),
        (2, 1, 60, 0.5),
        (3, 1, None, None),
    ]


def test_correlation_summary_reports_top_pair_and_pads_missing_entries(spark):
    matrix = make_category_matrix(spark, [[1, 2], [2, 1], [3, 4], [4, 3]])
    top_pairs = correlations.top_same_day_links(matrix), correlations.top_lagged_links(
        matrix
    )
    summary = correlations.summarize_top_correlations(
        spark.range(1).toDF("ledger_id"), *top_pairs
    ).first()
    assert (summary[1], summary[2::2]) == ("c000×c001", (0.6, 0, 0))
    assert summary[3] == summary[5]


def test_goal_progress_uses_only_entries_in_goal_month(spark):
    july = date(2025, 7, 1)
    committed_category = vocabulary.COMMITTED_CATEGORIES[0]
    entry_rows = [(july, INCOME, "pay", 1000), (july, EXPENSE, committed_category, 500)]
    entry_rows += [(july, EXPENSE, " tea", amount) for amount in (100, 101, 101)]
    entry_rows += [(date(2025, 6, 30), EXPENSE, "tea", 900)]
    entries = sheet(
        spark, tables.LIVE_ENTRIES, [(1, None, *e[:3], money(e[3])) for e in entry_rows]
    )
    thresholds = spark.createDataFrame(
        [(1, 100.0)], "ledger_id bigint, threshold double"
    )
    targets = [
        (BALANCE_GOAL, 99),
        (EVENT_GOAL, 1),
        (CATEGORY_GOAL, 604),
        (CATEGORY_GOAL, 0),
    ]
    targets += [("unknown", 5)]
    goal_rows = [
        (1, n, goal_type, "", money(target), "tea ")
        for n, (goal_type, target) in enumerate(targets)
    ]
    measures = goals.goal_measures(
        cleaning.clean_live_entries(entries), thresholds, july
    )
    progress = goals.goal_progress(sheet(spark, tables.GOAL_ROWS, goal_rows), measures)
    assert values(
        progress, "goal_no", "progress_value", "progress_ratio", "is_over_limit"
    ) == [
        (0, 198, 1.0, False),
        (1, 2, 2.0, True),
        (2, 302, 0.5, False),
        (3, 302, 0.0, True),
        (4, 0, 0.0, False),
    ]


def test_days_are_assigned_to_nearest_stored_centroid_by_scaled_distance(spark):
    centroid_rows = [
        [*vocabulary.PATTERN_HEADER, "meals", "tea"],
        ["0", "plain", "", "", "", "0", "0"],
        ["1", "lavish", "", "", "", "400", "10"],
        [vocabulary.SCALER_STD, "", "", "", "", "100", "2"],
    ]
    clusters = stored_model.parse_cluster_rows(
        sheet(
            spark, tables.CENTROID_ROWS, [(1, *row) for row in enumerate(centroid_rows)]
        )
    )
    expense_rows = [
        (1, 0, "tea", 10),
        (1, 2, "meals", 200),
        (1, 2, "tea", 5),
        (1, 3, "unknown", 999),
    ]
    scored_df = stored_model.score_series(
        aggregate_category_days(expenses(spark, expense_rows)), clusters
    )
    assert values(scored_df, "day", "cluster_name", "distance") == [
        (day(0), "lavish", 4),
        (day(1), "plain", 0),
        (day(2), "plain", 10.25**0.5),
        (day(3), "plain", 0),
    ]
    cluster_shares = stored_model.monthly_cluster_shares(scored_df)
    assert values(cluster_shares, "cluster_name", "day_share") == [
        ("lavish", 0.25),
        ("plain", 0.75),
    ]


def test_threshold_replay_smooths_using_only_rows_synced_before_each_run(spark):
    rows = [(1, "", "100", datetime(2025, 1, 31)), (1, "", "200", datetime(2025, 2, 1))]
    replay = parameters.replay_thresholds(
        make_synced_transactions(spark, rows), F.lit(date(2025, 3, 5))
    )
    assert values(replay, "run_date", "raw_threshold", "smoothed_threshold") == [
        (date(2025, 2, 1), 100, 100),
        (date(2025, 3, 1), 195, 128.5),
        (date(2025, 4, 1), 195, 148.4),
    ]


def test_historical_goal_targets_are_derived_from_previous_month(spark):
    goal_category = vocabulary.GOAL_CATEGORIES[0]
    expenses_df = expenses(
        spark,
        [
            (1, 0, goal_category, 2000),
            (1, 31, goal_category, 1801),
            (1, 91, goal_category, 5),
        ],
    )
    history = goals.attainment_history(expenses_df).withColumn(
        "goal_month", F.month("goal_month")
    )
    assert values(history, "goal_month", "target_value", "actual_value", "is_met") == [
        (2, 0, -1801, False),
        (2, 1800, 1801, False),
        (3, 0, 0, True),
        (3, 1620, 0, True),
        (4, 0, -5, False),
    ]
