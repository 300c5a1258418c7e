"""Tests for the category matrix and correlations between categories."""

import math

import numpy as np
import pytest

from ledgerloom import Settings
from ledgerloom.kernels import pearson
from ledgerloom.operators import categories, correlations
from tests.builders import expenses, make_category_matrix, values
from tests.compare import assert_same_rows


def test_support_counts_rows_and_matrix_excludes_undated_category(spark):
    rows = [(1, 0, "rare", 1)] * 19 + [(1, None, "undated", 1)] * 20
    rows += [(1, None, "kept", 1)] * 18 + [(1, 3, "kept", 2), (1, 5, "kept", 2)]
    habitual_df = expenses(spark, rows)
    histories = categories.build_category_histories(
        categories.aggregate_category_days(habitual_df)
    )
    default_df = categories.explode_matrix(categories.build_category_matrix(histories))
    all_days_df = categories.explode_matrix(
        categories.build_category_matrix(histories, all_habitual_days=True)
    )
    assert [row[1:] for row in values(default_df, "day", "category", "amount")] == [
        ("kept", 2),
        ("kept", 0),
        ("kept", 2),
    ]
    assert [amount for _, amount in values(all_days_df, "day", "amount")] == [
        0,
        0,
        0,
        2,
        0,
        2,
    ]


def test_detects_injected_lag_in_correct_direction(spark):
    leading = np.random.default_rng(8).integers(1, 100, 60)
    matrix = make_category_matrix(
        spark, np.column_stack([leading, np.roll(leading, 2), np.full(60, 5)])
    )
    best, runner_up = correlations.top_lagged_links(matrix).orderBy("rank_no").take(2)
    assert (best.category_a, best.category_b, best.lag_days) == ("c000", "c001", 2)
    assert (best.r, best.p_value, best.is_significant) == pytest.approx((1, 0, True))
    assert abs(runner_up.r) < 0.5
    assert values(
        correlations.same_day_correlations(matrix).filter("category_b = 'c002'"), "r"
    ) == [
        (None,),
        (None,),
    ]


def test_lagged_links_require_min_overlap_days(spark):
    amounts = np.random.default_rng(9).integers(1, 100, (31, 2))
    links = correlations.lagged_links(
        make_category_matrix(spark, amounts[:30], amounts)
    )
    assert values(links, "ledger_id", "lag_days", "overlap_days") == [(1, 1, 30)] * 2
    relaxed_settings = Settings(link_lags=(7,), min_overlap_days=10)
    links = correlations.lagged_links(
        make_category_matrix(spark, amounts), relaxed_settings
    )
    assert values(links, "lag_days", "overlap_days") == [(7, 24)] * 2


@pytest.mark.parametrize("tile_size", [1, 3])
def test_correlations_are_independent_of_tile_size(spark, tile_size):
    matrix = make_category_matrix(
        spark, np.random.default_rng(10).integers(0, 4, (40, 7))
    )
    spec = correlations.CorrelationSpec(lags=(0, 2))
    tiled = correlations.correlate(matrix, spec, tile_size).toArrow()
    assert tiled.num_rows == 2 * 7 * 7
    assert_same_rows(tiled, correlations.correlate(matrix, spec).toArrow())
    distinct_pairs = correlations.correlate(
        matrix, correlations.CorrelationSpec(wanted=np.less), tile_size
    )
    assert distinct_pairs.count() == 7 * 6 / 2


def test_early_pruning_of_weak_pairs_preserves_ties(spark):
    amounts = np.random.default_rng(11).integers(1, 99, (40, 9))
    amounts[:, :4] = amounts[:, :1] * [1, 3, 7, 11]
    matrix = make_category_matrix(spark, amounts)
    assert correlations.same_day_correlations(matrix, strongest=2).count() == 6
    top_links = correlations.top_same_day_links(matrix, Settings(top_links=2))
    assert values(top_links, "category_a", "category_b") == [
        ("c000", "c001"),
        ("c000", "c002"),
    ]


def test_p_values_match_numerical_integration():
    def integrate_density(r, n):
        angles = np.linspace(math.asin(abs(r)), math.pi / 2, 200_001)
        midpoints = (angles[1:] + angles[:-1]) / 2
        scale = math.exp(math.lgamma((n - 1) / 2) - math.lgamma(n / 2 - 1)) / math.sqrt(
            math.pi
        )
        return 2 * scale * np.cos(midpoints) ** (n - 3) @ np.diff(angles)

    cases = [
        (r, n)
        for r in (0, 0.02, -0.3, 0.5, 0.99, -1)
        for n in (30, 3, 5001, 31, 4, 548)
    ]
    r, n = map(np.array, zip(*cases))
    np.testing.assert_allclose(
        pearson.p_values(r, n), [integrate_density(*c) for c in cases], atol=1e-8
    )
