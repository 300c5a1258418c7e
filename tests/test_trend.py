"""Tests for trend and weekly seasonality decomposition."""

import numpy as np
import pytest

from ledgerloom.kernels import stl
from ledgerloom.operators import trend
from tests import brute_force
from tests.builders import make_daily_series, values
from tests.compare import assert_same_rows


def split_by_ledger(table):
    return dict(
        list(table.to_pandas().sort_values(table.column_names[:2]).groupby("ledger_id"))
    )


def test_decomposition_matches_reference_implementation(result):
    daily_cols = ["ledger_id", "day", "amount"]
    assert_same_rows(
        result("trend_decomposition").select(daily_cols),
        result("daily_spend").select(daily_cols),
    )
    for series in split_by_ledger(result("trend_decomposition")).values():
        amounts = series.amount.to_numpy(float)
        actual = series[["trend", "seasonal", "remainder"]].to_numpy()
        if len(amounts) < 14 or amounts.min() <= -1:
            assert np.isnan(actual).all()
        else:
            np.testing.assert_allclose(
                actual.T[:2], brute_force.stl_decompose(np.log1p(amounts)), atol=1e-6
            )
            np.testing.assert_allclose(
                actual.sum(axis=1), np.log1p(amounts), atol=1e-12
            )


def test_series_shorter_than_smoothing_windows_do_not_affect_adjacent_series():
    lengths = np.array([14, 0, 15, 20, 41, 48, 49, 50])
    all_series = [
        np.random.default_rng(length).normal(5, 1, length)
        for length in lengths
        if length
    ]
    expected = np.concatenate(
        [brute_force.stl_decompose(series) for series in all_series], axis=1
    )
    np.testing.assert_allclose(
        stl.decompose(np.concatenate(all_series), lengths), expected, atol=1e-6
    )


def test_trend_and_seasonality_are_robust_to_outlier():
    linear_trend = 5 + np.arange(140) / 200
    seasonal = np.tile([-0.2, -0.2, -0.1, -0.1, 0, 0.3, 0.3], 20)
    series = linear_trend + seasonal + np.random.default_rng(6).normal(0, 0.005, 140)
    series[70] += 3
    np.testing.assert_allclose(
        stl.decompose(series, np.array([140])), [linear_trend, seasonal], atol=0.02
    )


def test_ineligible_series_yield_nulls_without_affecting_other_ledgers(spark):
    daily = make_daily_series(
        spark, [99] * 13, [99] * 14, [99] * 20 + [-1], [99] * 20 + ["-0.99"]
    )
    levels = dict(
        values(trend.trend_drift(trend.decompose(daily)), "ledger_id", "level")
    )
    assert [levels[ledger_id] is None for ledger_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]
    assert levels[1] == pytest.approx(99)


def test_level_drift_and_chart_match_trend_component(result):
    drifts = split_by_ledger(result("trend_drift"))
    charts = split_by_ledger(result("trend_series"))
    for ledger_id, series in split_by_ledger(result("trend_decomposition")).items():
        level = np.expm1(series.trend.to_numpy())
        drift = drifts[ledger_id].iloc[0]
        assert (drift.last_day, drift.day_count) == (series.day.max(), len(series))
        expected = [level[-1], level[-1] - level[-30:][0]]
        np.testing.assert_allclose([drift.level, drift.drift], expected, atol=1e-9)
        np.testing.assert_allclose(charts[ledger_id].trend_amount, level)


def test_weekday_effect_compares_weekday_means(result):
    effects = split_by_ledger(result("weekday_effect"))
    fitted = split_by_ledger(result("trend_decomposition").drop_null())
    assert effects.keys() == fitted.keys()
    for ledger_id, series in fitted.items():
        by_weekday = series.groupby([day.weekday() for day in series.day]).seasonal
        assert list(effects[ledger_id].day_count) == list(by_weekday.size())
        np.testing.assert_allclose(
            effects[ledger_id].mean_seasonal, by_weekday.mean(), atol=1e-12
        )
        np.testing.assert_allclose(
            effects[ledger_id].fold_change, np.exp(np.ptp(by_weekday.mean()))
        )
