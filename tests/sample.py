"""Edge-case ledgers added to the base dataset. All data, including invalid cells, is synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from ledgerloom import vocabulary as words
from ledgerloom.sources import tables
from ledgerloom.vocabulary import EXPENSE, INCOME
from tests.builders import append_input_file, make_arrow_table, money

(
    UNDATED,
    ONLY_BILLS,
    CONSTANT,
    REFUNDED,
    ONE_DAY,
    WRONG_YEAR,
    MANY_CATEGORIES,
    DIRTY,
    WEEKLY,
    HEAVY_TAIL,
    ANCIENT,
    SHEETS_ONLY,
) = range(9001, 9013)

MEALS, DRINKS = "餐費", "飲料"
LAST_DAY = date(2025, 6, 30)
WIDE_SPACE = chr(0x3000)
NO_BREAK_SPACE = chr(0xA0)
ZERO_WIDTH_SPACE = chr(0x200B)


def _days_ago(days: int) -> str:
    return str(LAST_DAY - timedelta(days=int(days)))


def _make_transactions() -> dict[int, list[tuple]]:
    rng = np.random.default_rng(7)

    def make_expenses(
        days: int, categories: list[str], per_day: int = 1
    ) -> list[tuple]:
        return [
            (
                _days_ago(offset),
                EXPENSE,
                str(rng.choice(categories)),
                str(rng.integers(20, 400)),
            )
            for offset in range(days)
            for _ in range(per_day)
        ]

    return {
        UNDATED: [
            ("yesterday", EXPENSE, MEALS, str(amount)) for amount in range(1, 41)
        ],
        ONLY_BILLS: [
            (_days_ago(offset), EXPENSE, " 固定帳單", "9,000")
            for offset in (0, 30, 120)
        ],
        CONSTANT: [
            (_days_ago(n // 2), EXPENSE, (MEALS, DRINKS)[n % 2], "33.33")
            for n in range(260)
        ],
        REFUNDED: [
            *make_expenses(60, [MEALS]),
            (_days_ago(9), EXPENSE, MEALS, "-$90,000"),
        ],
        ONE_DAY: make_expenses(1, [MEALS, DRINKS], per_day=60),
        WRONG_YEAR: [
            *make_expenses(70, [MEALS, DRINKS], 2),
            ("2022-06-11", EXPENSE, MEALS, "50"),
        ],
        MANY_CATEGORIES: make_expenses(
            40, ["", "🍰", "ｚ", *(f"tag {n}" for n in range(67))], 55
        ),
        DIRTY: [
            (None, None, None, None),
            ("", "", "", ""),
            ("2025-03-09 02:30", EXPENSE, f"{WIDE_SPACE}{MEALS}\n", "64.125"),
            (
                "2025/6/30T23:59:59",
                EXPENSE,
                MEALS + ZERO_WIDTH_SPACE,
                "9999999999999999.99",
            ),
            (
                "2025/6/30T23:59:59",
                EXPENSE,
                MEALS + ZERO_WIDTH_SPACE,
                "9999999999999999.99",
            ),
            ("2025-07-01 0:00", EXPENSE, MEALS, "9999999999999999.995"),
            ("2025-06-01 24:00", EXPENSE, None, "2e2"),
            ("2025-02-29", EXPENSE, MEALS, "1e-99999999"),
            (f"{NO_BREAK_SPACE}2025-6/1 ", INCOME, "salary", "NT$ 2,500"),
            ("2025-06-02", f" {EXPENSE}", MEALS, "70."),
            ("2023-01-01", "transfer", "100%s", "(260)"),
        ],
        WEEKLY: [
            (_days_ago(offset), EXPENSE, MEALS, str(100 + offset % 7 * 30))
            for offset in range(124)
        ],
        HEAVY_TAIL: [
            (_days_ago(n), EXPENSE, MEALS, str(10 ** max(7 - n, 1))) for n in range(123)
        ],
        ANCIENT: [
            ("1678-01-01", EXPENSE, "100%s", "5"),
            ("1678-02-28", EXPENSE, "100%s", "5"),
        ],
    }


def _make_ledger_rows() -> list[tuple]:
    def synced_at(index: int) -> datetime:
        return datetime(2025, 4 + index % 4, 1, index % 2)

    # Row numbers are widely spaced so that each ledger spans many blocks.
    return [
        (ledger_id, 2**33 + index * 9000, *cells, synced_at(index))
        for ledger_id, rows in _make_transactions().items()
        for index, cells in enumerate(rows)
    ]


def _make_live_entries() -> list[tuple]:
    logged_at = datetime(2025, 7, 2, 9)
    july = date(2025, 7, 1)
    return [
        (DIRTY, logged_at, july, EXPENSE, f" {MEALS}", money("100.10")),
        *[(DIRTY, logged_at, july, EXPENSE, MEALS, money("100.11"))] * 2,
        (DIRTY, logged_at, None, EXPENSE, None, money(500)),
        (DIRTY, logged_at, date(2025, 6, 30), EXPENSE, MEALS, money(700)),
        (DIRTY, logged_at, date(2025, 8, 1), INCOME, None, money(900)),
        (DIRTY, logged_at, july, None, MEALS, money(900)),
        (REFUNDED, logged_at, july, EXPENSE, MEALS, None),
        (WEEKLY, logged_at, july, EXPENSE, MEALS, money(-40)),
    ]


def _make_param_rows() -> list[tuple]:
    return [
        (DIRTY, 2, words.THRESHOLD_PARAM, " 100.1 ", "first"),
        (DIRTY, 900_000, words.THRESHOLD_PARAM, None, None),
        (DIRTY, 3, f"{words.LEVEL_PARAM} ", "5", ""),
        (REFUNDED, 1, words.THRESHOLD_PARAM, "-1e0", ""),
        (REFUNDED, 2, words.LEVEL_PARAM, "77", ""),
        (WEEKLY, 4, words.THRESHOLD_PARAM, "3d", ""),
        (SHEETS_ONLY, 1, words.THRESHOLD_PARAM, "10", ""),
        (SHEETS_ONLY, 2, None, None, None),
    ]


def _make_metric_rows() -> list[tuple]:
    rate_label = words.METRICS["monthly_rate"]
    return [
        (DIRTY, 8, rate_label, "2.5", ""),
        (DIRTY, 30, "stale", "1", ""),
        (DIRTY, 31, None, None, None),
        (WEEKLY, 8, rate_label, "3.5", ""),
        (WEEKLY, 40, rate_label, "nan", ""),
        (SHEETS_ONLY, 8, rate_label, "-0.5", ""),
    ]


def _make_centroid_rows() -> list[tuple]:
    header = [*words.PATTERN_HEADER, MEALS, None, MEALS]
    clusters = [
        ["--2", "low", "3", "", "", "100", "0", "100", "surplus"],
        ["07", None, "x", "", "", "220", "0", "220"],
        ["07", "twin", "-3", "", "", "220", "0", "220"],
        ["1\n", "not a cluster"],
        [],
    ]
    scales = [words.SCALER_STD, "", "", "", "", "60", "1", "60"]
    grids = {
        WEEKLY: [header, *clusters, [*scales[:-1], "0"], scales],
        WRONG_YEAR: [header, *clusters, scales],
        CONSTANT: [header, *clusters, scales],
        DIRTY: [header, *clusters, scales[:-1]],
        REFUNDED: [header, *clusters, ["3"], scales],
        SHEETS_ONLY: [list(words.PATTERN_HEADER), *clusters],
    }
    return [
        (ledger_id, index * 50_000, cells)
        for ledger_id, grid in grids.items()
        for index, cells in enumerate(grid)
    ]


def _make_diagnostic_rows() -> list[tuple]:
    coefficients = {
        DIRTY: [
            ("Lag_1", "-0.2"),
            ("IsWeekend", "0.3"),
            (None, "-0"),
            ("Lag_7", "0"),
            ("x", "?"),
        ],
        WEEKLY: [("IsWeekend", "30"), ("Lag_1", "0")],
        CONSTANT: [("IsWeekend", "-25"), ("IsWeekend", "25")],
        REFUNDED: [("IsWeekend", "9"), ("Lag_1", None)],
        ONE_DAY: [("Lag_7", "0"), ("IsWeekend", "9"), ("Lag_1", "1e-30")],
    }
    return [
        (ledger_id, row_no, words.COEFFICIENT_SECTION, *entry)
        for ledger_id, entries in coefficients.items()
        for row_no, entry in enumerate(entries)
    ]


def _make_outlook_rows() -> list[tuple]:
    labels = [
        "early",
        "【A】",
        "a",
        "b",
        "c",
        None,
        "【】",
        " 【【 A 】】",
        "【open",
        "d",
        "【A】",
        "e",
    ]
    return [
        (DIRTY, n * 40_000, label, " -5" if n % 2 else None)
        for n, label in enumerate(labels)
    ]


def _make_goal_rows() -> list[tuple]:
    goals = [
        (words.BALANCE_GOAL, 100, MEALS),
        (words.CATEGORY_GOAL, 200, f"{MEALS} "),
        (words.CATEGORY_GOAL, -5, None),
        (words.EVENT_GOAL, 0, ""),
        ("unknown", 1, ""),
        (None, None, None),
    ]
    return [
        (
            ledger_id,
            index * 30_000,
            goal_type,
            "",
            None if target is None else money(target),
            category,
        )
        for ledger_id in (DIRTY, SHEETS_ONLY)
        for index, (goal_type, target, category) in enumerate(goals)
    ]


def _make_import_grids() -> list[tuple]:
    header = ["Amount", None, "Category", "Memo", "Memo", "Type", "Date"]
    entry = ["$5", "", f" {MEALS}", "", "", EXPENSE, "2025/6/1", "surplus"]
    grids = {
        DIRTY: [header, entry, entry[:3], [], header],
        WEEKLY: [["date", "Type", "Category", "Amount", "Amount"], entry],
        CONSTANT: [[], entry],
    }
    return [
        (ledger_id, 7 + index * 50_000, cells)
        for ledger_id, grid in grids.items()
        for index, cells in enumerate(grid)
    ]


def write_sample(base_dir: Path, output_dir: Path) -> None:
    """Write the tables in `base_dir` to `output_dir`, appending the edge-case ledgers."""
    edge_case_rows = {
        tables.SYNCED_LEDGER_ROWS: _make_ledger_rows(),
        tables.LIVE_ENTRIES: _make_live_entries(),
        tables.IMPORT_GRIDS: _make_import_grids(),
        tables.PARAM_ROWS: _make_param_rows(),
        tables.METRIC_ROWS: _make_metric_rows(),
        tables.CENTROID_ROWS: _make_centroid_rows(),
        tables.DIAGNOSTIC_ROWS: _make_diagnostic_rows(),
        tables.OUTLOOK_ROWS: _make_outlook_rows(),
        tables.GOAL_ROWS: _make_goal_rows(),
    }
    for table, rows in edge_case_rows.items():
        edge_case_data = make_arrow_table(table, rows)
        base_data = pq.read_table(
            table.path(str(base_dir)), columns=edge_case_data.column_names
        )
        append_input_file(output_dir, table, base_data)
        append_input_file(output_dir, table, edge_case_data)
