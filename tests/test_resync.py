"""Tests for applying changes from refetched sheets to the mirror table."""

import pytest

from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.plans.resync import apply_fetch, mirror_table, resync
from ledgerloom.sources import tables
from ledgerloom.vocabulary import EXPENSE, INCOME
from tests.builders import sheet, values
from tests.compare import assert_same_rows

FIRST_SYNC_ROWS = [
    (1, 1, "2025-04-01", INCOME, "pay", "1200"),
    (1, 2, "2025-05-01", INCOME, "pay", "1000"),
    (1, 3, "2025-05-31", EXPENSE, "meals", "30"),
    (1, 4, "2025-05-02", f" {EXPENSE}", "meals", "5"),
    (1, 5, "someday", EXPENSE, None, "7"),
    (2, 1, "2025-05-01", EXPENSE, "meals", "9"),
]
RESYNC_ROWS = [
    (1, 1, "2025/4/1", INCOME, "pay ", "1,200"),
    (1, 2, "2025-05-01", INCOME, "pay", "1000"),
    (1, 3, "2025-06-01", EXPENSE, "meals", "30"),
    (1, 4, "2025-05-02", EXPENSE, "meals", "5"),
    (1, 5, None, EXPENSE, "", "7"),
    (1, 6, "", EXPENSE, "meals", "2"),
]


def test_resync_applies_changes_idempotently_and_restates_balances(spark, tmp_path):
    initial_df, updated_df = (
        sheet(spark, tables.LEDGER_ROWS, rows)
        for rows in (FIRST_SYNC_ROWS, RESYNC_ROWS)
    )
    output_dir = str(tmp_path)
    apply_fetch(initial_df, output_dir, 1)
    apply_fetch(updated_df, output_dir, 2)
    next(tmp_path.glob("*/changes/batch_no=2/_SUCCESS")).unlink()

    for _ in range(2):
        restated_df = resync(updated_df, output_dir, 2)
        assert values(restated_df, *restated_df.columns) == [
            (1, "2025-05", 0, 2, 0, 970, 995),
            (1, "2025-06", 0, 1, 0, 0, -30),
            (1, "undated", 1, 0, 0, -7, -9),
            (2, "2025-05", 0, 0, 1, -9, 0),
        ]
    assert resync(updated_df, output_dir, 3).isEmpty()
    mirror_df = mirror_table(spark, output_dir).read().drop("txn_month")
    assert_same_rows(mirror_df.toArrow(), clean_transactions(updated_df).toArrow())
    with pytest.raises(tables.InputError, match="later fetch"):
        apply_fetch(initial_df, output_dir, 2)
