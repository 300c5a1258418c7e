"""Tests for daily features and low-spend flags."""

import numpy as np
import pytest

from ledgerloom import Settings
from ledgerloom.operators import expanding, features
from tests.builders import make_daily_series, values

TEN_DAY_AMOUNTS = [100, 200, 300, 400, 50, None, 10, 500, 30, 600]


def test_features_match_hand_computed_values(spark):
    daily_df = features.with_features(make_daily_series(spark, TEN_DAY_AMOUNTS))
    actual = daily_df.orderBy("day").toArrow().to_pydict()
    assert actual["lag_1"] == [0, 100, 200, 300, 400, 50, 0, 10, 500, 30]
    assert actual["lag_7"] == [0, 0, 0, 0, 0, 0, 0, 100, 200, 300]
    assert actual["rolling_mean_3"] == [0, 100, 150, 200, 300, 250, 150, 20, 170, 180]
    assert actual["is_weekend"] == [0, 0, 0, 0, 0, 1, 1, 0, 0, 0]
    assert actual["days_to_payday"] == [4, 3, 2, 1, 0, 30, 29, 28, 27, 26]
    assert actual["baseline"] == [None, None, None, None, 175, 100, 62.5, 30, 40, 30]
    assert actual["is_low_raw"] == [0, 0, 0, 0, 1, 1, 1, 0, 1, 0]
    assert actual["low_spend_streak"] == [0, 0, 0, 0, 0, 1, 2, 3, 0, 1]
    assert tuple(features.low_spend_rates(daily_df).first()) == (
        0,
        10,
        0.4,
        0.4,
        0.2,
        0.1,
    )
    assert values(features.model_rows(daily_df), "idx") == [(idx,) for idx in range(6)]


def test_features_do_not_leak_future_data(spark):
    amounts = np.random.default_rng(2).integers(0, 9, 150) * 50
    daily_df = features.with_features(make_daily_series(spark, amounts[:100], amounts))
    early_rows = (
        daily_df.filter("day_idx < 100")
        .orderBy("ledger_id", "day")
        .drop("ledger_id")
        .collect()
    )
    assert early_rows[:100] == early_rows[100:]


def test_weekly_periodic_series_has_no_low_spend_days_after_warm_up(spark):
    week = ["0.10", "0.30", "0.70", "19.99", "33.33", "250.01", "0"]
    low_spend_df = features.with_baselines(make_daily_series(spark, week * 20)).filter(
        "is_low_raw = 1"
    )
    assert max(values(low_spend_df, "day_idx")) < (28,)


def test_one_cent_below_large_baseline_is_flagged_low(spark):
    daily_df = make_daily_series(
        spark, ["900000000000000.02"] * 4 + ["900000000000000.01"]
    )
    assert values(
        features.with_baselines(daily_df).filter("is_low_raw = 1"), "day_idx"
    ) == [(4,)]


def test_streaks_are_unbounded_and_partitioned_by_ledger(spark):
    decreasing = list(range(400, 0, -1))
    streaks = features.with_low_spend_streaks(
        make_daily_series(spark, decreasing, decreasing[:6])
    )
    status = features.streak_status(streaks)
    assert values(status, "ledger_id", "longest_streak") == [(0, 395), (1, 1)]


@pytest.mark.parametrize("level", [0.0, 0.25, 0.6, 1.0])
def test_expanding_baseline_matches_numpy(spark, level):
    amounts = np.random.default_rng(3).integers(-3, 12, 90) * 25
    settings = Settings(baseline_quantile=level)
    daily_df = expanding.expanding_baseline(
        make_daily_series(spark, amounts), settings
    ).orderBy("day")
    actual = daily_df.toArrow()["expanding_baseline"].to_pylist()
    assert actual[:4] == [None] * 4
    assert actual[4:] == pytest.approx(
        [np.quantile(amounts[:n], level) for n in range(4, 90)]
    )


def test_baseline_and_payday_are_configurable(spark):
    amounts = np.random.default_rng(4).integers(0, 500, 60)
    settings = Settings(
        payday=10, baseline_quantile=0.5, baseline_weeks=3, baseline_min_days=2
    )
    daily_df = features.with_features(make_daily_series(spark, amounts), settings)
    actual = daily_df.orderBy("day").toArrow().to_pydict()
    histories = [
        amounts[:n] if n < 14 else amounts[n % 7 : n : 7][-3:] for n in range(2, 60)
    ]
    assert actual["baseline"] == [None, None, *map(np.median, histories)]
    assert actual["days_to_payday"][8:11] == [1, 0, 30]
