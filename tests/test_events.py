"""Tests for large-event rates and generalized Pareto tail fits."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.kernels import pareto
from ledgerloom.operators import events
from ledgerloom.operators.event_backtest import backtest_events
from tests import brute_force
from tests.builders import expenses, money
from tests.compare import select


def fit_excesses(spark, excess):
    df = expenses(spark, [(1, 0, "travel", amount) for amount in excess])
    bounds = {"threshold": F.lit(money(0)), "max_amount": F.lit(money(max(excess)))}
    return events.fit_tails(df.withColumns(bounds)).first()


def test_tail_fits_reach_grid_search_max_likelihood(result, sample):
    sql = "SELECT ledger_id, list(amount - threshold) FROM spend_split WHERE is_large GROUP BY ALL"
    excess_by_ledger = dict(zip(*select(sample, sql).to_pydict().values()))
    fits = result("tail_fit").to_pylist()
    assert len(fits) == len(excess_by_ledger)
    for fit in fits:
        excess = np.array(excess_by_ledger[fit["ledger_id"]])
        summary_stats = (fit["event_count"], fit["mean_excess"], fit["max_excess"])
        assert summary_stats == pytest.approx(
            (len(excess), excess.mean(), excess.max())
        )
        log_lik = brute_force.pareto_log_likelihood(excess, fit["shape"], fit["scale"])
        assert fit["mean_log_lik"] == pytest.approx(log_lik, abs=1e-8)
        assert log_lik >= brute_force.max_pareto_log_likelihood(excess) - 1e-8


@pytest.mark.parametrize("seed", range(25))
def test_fit_finds_global_maximum_of_multimodal_likelihood_on_small_samples(seed):
    rng = np.random.default_rng(seed)
    excess = rng.lognormal(0, rng.choice([0.1, 1, 4]), rng.integers(1, 12))
    excess /= excess.max()
    log_lik, shape, scale = pareto.fit(excess, np.ones(len(excess)))
    assert log_lik == pytest.approx(
        brute_force.pareto_log_likelihood(excess, shape, scale)
    )
    assert log_lik >= brute_force.max_pareto_log_likelihood(excess) - 1e-8


@pytest.mark.parametrize("shape", [-0.6, 0.25, 1.3])
def test_recovers_known_tail_parameters_from_binned_excesses(spark, shape):
    quantile_levels = (np.arange(30_000) + 0.5) / 30_000
    excess = np.round(100_000 / shape * ((1 - quantile_levels) ** -shape - 1), 2)
    fit = fit_excesses(spark, np.concatenate([excess, excess + 0.01]))
    assert (fit.shape, fit.scale) == pytest.approx((shape, 100_000), rel=0.01)
    log_lik = brute_force.pareto_log_likelihood(
        np.r_[excess, excess + 0.01], fit.shape, fit.scale
    )
    assert fit.mean_log_lik == pytest.approx(log_lik, abs=1e-8)


def test_equal_excesses_fit_uniform_distribution(spark):
    fit = fit_excesses(spark, ["0.10"] * 3)
    assert (fit.shape, fit.scale) == (-1, 0.1)


def test_expected_size_is_derived_from_tail_fit(result):
    sizes = result("expected_event_size").to_pandas()
    assert set(sizes.ledger_id) == set(
        result("event_threshold")["ledger_id"].to_pylist()
    )
    assert set(sizes.basis) == {"tail_mean", "mean_excess", "no_events"}
    for row in sizes.itertuples():
        if row.event_count == 0:
            assert (row.basis, row.shape, row.expected_size) == ("no_events", 0, 0)
        elif row.shape < 1:
            assert row.basis == "tail_mean"
            assert row.expected_size == pytest.approx(
                row.threshold + row.scale / (1 - row.shape)
            )
        else:
            assert row.basis == "mean_excess"
            assert row.expected_size == pytest.approx(row.threshold + row.mean_excess)


def test_monthly_forecast_is_fitted_on_prior_months_only(result, sample):
    sql = (
        "SELECT ledger_id, list({ts: ts, amount: amount}) FROM spend_split "
        "JOIN clean_dates USING (ledger_id, row_no) WHERE ts IS NOT NULL GROUP BY ALL"
    )
    txns_by_ledger = dict(zip(*select(sample, sql).to_pydict().values()))
    cases = []
    for ledger_id, txns in txns_by_ledger.items():
        months = [txn["ts"].year * 12 + txn["ts"].month - 1 for txn in txns]
        for month in range(min(months) + 1, max(months) + 1):
            history = [txn for txn, txn_month in zip(txns, months) if txn_month < month]
            actual = [
                txn["amount"]
                for txn, txn_month in zip(txns, months)
                if txn_month == month
            ]
            cases.append(
                (ledger_id, date(month // 12, month % 12 + 1, 1), history, actual)
            )
    backtest = result("large_event_backtest").to_pylist()
    backtest_by_key = {(row["ledger_id"], row["month_start"]): row for row in backtest}
    assert len(backtest) == len(backtest_by_key) == len(cases)

    for ledger_id, month, history, actual in cases:
        row, amounts = backtest_by_key[ledger_id, month], sorted(
            txn["amount"] for txn in history
        )
        lower_idx, fraction = divmod(Decimal("0.95") * (len(amounts) - 1), 1)
        lower = amounts[int(lower_idx)]
        upper = amounts[int(lower_idx) + (fraction > 0)]
        threshold, timestamps = lower + (upper - lower) * fraction, [
            txn["ts"] for txn in history
        ]
        excess = np.array(
            [float(amount - threshold) for amount in amounts if amount > threshold]
        )
        rate = len(excess) * 30 / max((max(timestamps) - min(timestamps)).days, 30)
        large_amounts = [amount for amount in actual if amount > threshold]
        assert (row["threshold"], row["monthly_rate"]) == pytest.approx(
            (float(threshold), rate)
        )
        assert (row["actual_count"], row["actual_amount"]) == (
            len(large_amounts),
            sum(large_amounts),
        )
        assert row["expected_amount"] == pytest.approx(rate * row["expected_size"])
        if not len(excess):
            assert (row["shape"], row["scale"], row["expected_size"]) == (0, None, 0)
        elif actual:
            log_lik = brute_force.pareto_log_likelihood(
                excess, row["shape"], row["scale"]
            )
            assert log_lik >= brute_force.max_pareto_log_likelihood(excess) - 1e-8
            mean = (
                row["scale"] / (1 - row["shape"]) if row["shape"] < 1 else excess.mean()
            )
            assert row["expected_size"] == pytest.approx(row["threshold"] + mean)


def test_forecast_carries_over_empty_months_and_threshold_is_exclusive(spark):
    rows = [(1, 0, "meals", 100), (1, 5, "meals", 200), (1, None, "meals", 9000)]
    rows += [(1, 70, "meals", amount) for amount in (195, "195.01", "195.01")]
    rows += [(2, 0, "meals", 5)]
    actual = backtest_events(expenses(spark, rows)).orderBy("month_start").collect()
    assert [tuple(row)[1:] for row in actual] == [
        (date(2024, 2, 1), 195, 1, -1, 5, 197.5, 197.5, 0, 0),
        (date(2024, 3, 1), 195, 1, -1, 5, 197.5, 197.5, 2, money("390.02")),
    ]
