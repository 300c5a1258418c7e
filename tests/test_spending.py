"""Tests for event thresholds, large event flagging, and the daily spend series."""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from ledgerloom.operators import quantiles, spending
from ledgerloom.operators.skew import repartition_by_block
from tests.builders import day, expenses, money, values
from tests.compare import assert_rank_error_within, load_sorted_amounts


def make_expenses_from_amounts(spark, *ledgers):
    rows = [
        (n, 0, "meals", amount)
        for n, amounts in enumerate(ledgers)
        for amount in amounts
    ]
    return expenses(spark, rows)


def test_threshold_interpolates_and_ties_are_not_flagged_as_large(spark):
    expenses_df = make_expenses_from_amounts(
        spark, range(1, 21), range(1, 22), [7], [5] * 30
    )
    thresholds = spending.event_thresholds(expenses_df)
    assert values(
        thresholds, "ledger_id", "threshold", "event_count", "max_amount"
    ) == [
        (0, Decimal("19.05"), 1, 20),
        (1, 20, 1, 21),
        (2, 7, 0, 7),
        (3, 5, 0, 5),
    ]
    large_df = spending.flag_large_events(
        repartition_by_block(expenses_df, "amount"), thresholds
    ).filter("is_large")
    assert values(large_df, "ledger_id", "amount") == [(0, 20), (1, 21)]


@pytest.mark.parametrize("level", ["0", "0.333", "0.5", "0.95", "1"])
def test_quantile_is_exact_across_buckets_signs_and_ties(spark, level):
    rng = np.random.default_rng(1)
    ledgers = [
        sorted(
            map(money, rng.choice([-1, 0, 1, 1], size) * rng.lognormal(3, sigma, size))
        )
        for size in (1, 2, 3, 20, 21, 41, 500)
        for sigma in (0.001, 1, 6)
    ]

    def reference_quantile(amounts):
        rank, fraction = divmod(Fraction(level) * (len(amounts) - 1), 1)
        lower = Fraction(amounts[rank])
        upper = Fraction(amounts[rank + bool(fraction)])
        return lower + (upper - lower) * fraction

    expenses_df = make_expenses_from_amounts(spark, *ledgers)
    actual = quantiles.exact_quantile(expenses_df, ["ledger_id"], Decimal(level))
    assert values(actual, "ledger_id", "quantile") == list(
        enumerate(map(reference_quantile, ledgers))
    )


def test_daily_spend_fills_gaps_and_excludes_large_and_undated_expenses(spark):
    small_rows = [(1, 0, "meals", 10)] * 20 + [
        (1, 3, "meals", -4),
        (1, None, "meals", 9),
    ]
    expenses_df = expenses(
        spark, [*small_rows, (1, 9, "meals", 5000), (2, None, "meals", 1)]
    )
    expenses_df = repartition_by_block(expenses_df, "amount", "day")
    flagged_df = spending.flag_large_events(
        expenses_df, spending.event_thresholds(expenses_df)
    )
    daily = spending.daily_spend(spending.day_totals(flagged_df.filter("not is_large")))
    assert values(daily, "ledger_id", "day", "day_idx", "amount", "txn_count") == [
        (1, day(0), 0, 200, 20),
        (1, day(1), 1, 0, 0),
        (1, day(2), 2, 0, 0),
        (1, day(3), 3, -4, 1),
    ]


def test_approximate_threshold_has_bounded_rank_error_and_exact_counts(result, sample):
    amounts_by_ledger = load_sorted_amounts(sample)
    estimates = result("approx_event_threshold").to_pylist()
    assert len(estimates) == len(amounts_by_ledger)
    for row in estimates:
        amounts = amounts_by_ledger[row["ledger_id"]]
        assert_rank_error_within(row["threshold"], amounts, 0.005)
        assert row["expense_count"] == len(amounts)
        assert row["event_count"] == sum(
            amount > row["threshold"] for amount in amounts
        )


def test_sketch_error_bound_holds_at_all_sizes_when_merged_across_partitions(spark):
    sizes = spark.range(1, 900).selectExpr(
        "id AS ledger_id", "id + int(pow(id / 200, 6)) AS size"
    )
    expenses_df = sizes.selectExpr(
        "ledger_id", "explode(sequence(1, size)) AS amount"
    ).repartition(13)
    for row in spending.approximate_thresholds(expenses_df).collect():
        assert_rank_error_within(row.threshold, range(1, row.expense_count + 1), 0.005)
