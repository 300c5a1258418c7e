"""Tests for clustering days and scoring them against a stored model."""

import numpy as np
import pytest

from ledgerloom.kernels import kmeans, silhouette
from ledgerloom.operators import day_vectors, patterns
from ledgerloom.vocabulary import PATTERN_NAMES
from tests import brute_force
from tests.builders import make_category_matrix
from tests.compare import assert_same_rows, select, run_reference_query


def pivot_by_ledger(table, column):
    """Pivot a long-format table into one day-by-category pandas DataFrame per ledger."""
    return {
        ledger_id: pdf.pivot(index="day", columns="category", values=column).astype(
            float
        )
        for ledger_id, pdf in table.to_pandas().groupby("ledger_id")
    }


@pytest.fixture(scope="module")
def vectors(sample):
    return pivot_by_ledger(run_reference_query(sample, "standardized_day_vectors"), "z")


@pytest.fixture(scope="module")
def amounts(sample):
    return pivot_by_ledger(run_reference_query(sample, "category_day_matrix"), "amount")


@pytest.fixture(scope="module")
def partitions(result):
    days = result("day_clusters").to_pandas().set_index("day").sort_index()
    return dict(list(days.groupby(["ledger_id", "k"])))


@pytest.fixture(scope="module")
def best_labels(result, partitions):
    best = result("cluster_count_selection").to_pandas().query("is_best")
    return {
        row.ledger_id: partitions[row.ledger_id, row.k].cluster_no
        for row in best.itertuples()
    }


def test_fits_every_feasible_cluster_count(vectors, partitions):
    assert partitions.keys() == {
        (ledger_id, k)
        for ledger_id, z in vectors.items()
        for k in range(2, 7)
        if k < len(z) and k <= len(z.drop_duplicates())
    }


def test_clusters_converge_and_are_numbered_by_ascending_mean_spend(
    vectors, amounts, partitions
):
    for (ledger_id, k), days in partitions.items():
        z, labels = vectors[ledger_id], days.cluster_no
        assert list(days.index) == list(z.index)
        assert set(labels) == set(range(k))
        distances = brute_force.distances(
            z.to_numpy(), z.groupby(labels).mean().to_numpy()
        )
        np.testing.assert_allclose(
            days.distance, distances[np.arange(len(z)), labels], atol=1e-9
        )
        np.testing.assert_allclose(days.distance, distances.min(axis=1), atol=1e-9)
        mean_totals = amounts[ledger_id].sum(axis=1).groupby(labels).mean()
        assert mean_totals.round(9).is_monotonic_increasing


@pytest.mark.parametrize("k", range(2, 7))
def test_inertia_is_within_tolerance_of_reference_kmeans(vectors, partitions, k):
    ledger_ids = [ledger_id for ledger_id, count in partitions if count == k]
    rng = np.random.default_rng(k)
    actual = sum(
        (partitions[ledger_id, k].distance ** 2).sum() for ledger_id in ledger_ids
    )
    reference = sum(
        brute_force.kmeans_inertia(vectors[ledger_id].to_numpy(), k, rng)
        for ledger_id in ledger_ids
    )
    assert actual <= 1.01 * reference


def test_selects_cluster_count_with_highest_silhouette(result, vectors, partitions):
    scores = result("cluster_count_selection").to_pandas().sort_values("k")
    assert len(scores) == len(partitions)
    for row in scores.itertuples():
        days = partitions[row.ledger_id, row.k]
        points = vectors[row.ledger_id].to_numpy()
        labels = days.cluster_no.to_numpy()
        score = brute_force.silhouette(points, labels)
        expected = (len(days), (days.distance**2).sum(), score)
        assert (row.day_count, row.inertia, row.silhouette) == pytest.approx(expected)
    best_indices = scores.silhouette.round(9).groupby(scores.ledger_id).idxmax()
    assert set(scores.query("is_best").index) == set(best_indices)


def test_profiles_summarize_best_clustering(result, amounts, best_labels):
    profiles = result("cluster_profiles").to_pandas()
    assert len(profiles) == sum(labels.nunique() for labels in best_labels.values())
    for row in profiles.itertuples():
        matrix = amounts[row.ledger_id]
        days = matrix[best_labels[row.ledger_id] == row.cluster_no]
        assert (row.matrix_days, row.day_count) == (len(matrix), len(days))
        assert row.day_share == len(days) / len(matrix)
        assert row.mean_total == pytest.approx(days.sum(axis=1).mean())
        assert row.top_category == days.mean().round(9).idxmax()
        assert row.cluster_name == PATTERN_NAMES[row.cluster_no]


def test_latest_pattern_matches_cluster_of_last_day(result, amounts, best_labels):
    profiles = (
        result("cluster_profiles").to_pandas().set_index(["ledger_id", "cluster_no"])
    )
    latest = result("latest_pattern").to_pandas()
    assert sorted(latest.ledger_id) == sorted(best_labels)
    for row in latest.itertuples():
        labels = best_labels[row.ledger_id]
        profile = profiles.loc[row.ledger_id, row.cluster_no]
        assert (row.day, row.cluster_no) == (labels.index[-1], labels.iloc[-1])
        assert row.k == labels.nunique()
        assert float(row.day_total) == pytest.approx(
            amounts[row.ledger_id].iloc[-1].sum()
        )
        assert (row.cluster_name, row.top_category) == (
            profile.cluster_name,
            profile.top_category,
        )


def test_recovers_synthetic_clusters_regardless_of_other_ledgers(spark):
    rng = np.random.default_rng(11)
    true_labels = np.arange(60) % 3
    points = np.array([[900, 900], [50, 50], [900, 50]])[true_labels] + rng.integers(
        0, 9, (60, 2)
    )
    baseline_df = patterns.cluster_days(make_category_matrix(spark, points))
    best = patterns.flag_best_clustering(baseline_df).where("is_best").first()
    assert (best.k, best.labels) == (3, [2, 0, 1] * 20)

    multi_ledger_df = make_category_matrix(
        spark, points, rng.integers(0, 9, (50, 4))
    ).repartition(7)
    actual_df = patterns.cluster_days(multi_ledger_df).where("ledger_id = 0")
    assert sorted(actual_df.collect()) == sorted(baseline_df.collect())


def test_merging_wide_ledger_categories_preserves_cluster_assignments(spark):
    rng = np.random.default_rng(12)
    distinct_days = rng.integers(1, 500, (11, 70)) * (rng.random((11, 70)) < 0.4)
    wide_ledger = np.vstack([distinct_days, np.zeros((2, 70), int), distinct_days[:3]])
    matrix_df = make_category_matrix(spark, wide_ledger, rng.integers(1, 500, (20, 2)))
    merged_df = patterns.explode_day_assignments(
        patterns.cluster_days(matrix_df, slabs_per_task=3)
    )
    expected_df = patterns.explode_day_assignments(patterns.cluster_days(matrix_df))
    assert_same_rows(merged_df.toArrow(), expected_df.toArrow())


def test_tie_breaking_is_independent_of_block_size_and_other_ledgers(spark):
    tied_ledgers = [
        np.array(
            [np.roll([100] * 3 + [0] * (size - 3), shift) for shift in range(size)]
        ).repeat(n, 1)
        for size, n in zip(range(7, 13), (1, 1, 4, 9, 1, 6))
    ]
    combined_df = make_category_matrix(
        spark, *tied_ledgers, np.random.default_rng(5).integers(1, 500, (5, 300))
    )

    def collect_labels(matrix_df, slabs_per_task):
        clusters_df = patterns.cluster_days(matrix_df, slabs_per_task=slabs_per_task)
        return sorted(
            clusters_df.where("ledger_id < 6")
            .select("ledger_id", "k", "labels")
            .collect()
        )

    expected = collect_labels(make_category_matrix(spark, *tied_ledgers), 2048)
    assert collect_labels(combined_df, 3) == collect_labels(combined_df, 50) == expected
    slabs_df = day_vectors.apply_to_slabs(
        combined_df, lambda table: table.select([0]), "ledger_id bigint", 3
    )
    assert slabs_df.where("ledger_id = 6").count() == 8


@pytest.mark.parametrize("seed", range(20))
def test_kmeans_leaves_no_empty_clusters_with_few_tied_points(seed):
    rng = np.random.default_rng(seed)
    lattice = np.array([(x, y) for x in range(3) for y in range(3)], dtype=float)
    points = rng.permutation(lattice)[: rng.integers(6, 10)]
    weights = rng.choice([1.0, 1000.0], len(points))
    centred = points - weights @ points / weights.sum()
    labels_per_k = kmeans.fit_kmeans(
        centred, weights, [2, 3, 4, 5, 6], restarts=2, seed=seed
    )
    assert [len(set(labels)) for labels in labels_per_k] == [2, 3, 4, 5, 6]


def test_silhouette_of_two_pairs_and_singleton_cluster():
    points = np.array([[0.0], [1], [10], [11]])
    labels = np.array([[0, 0, 1, 1], [0, 1, 1, 1]])
    pair_scores, singleton_scores = silhouette.scores(
        points, np.ones(4), labels, np.arange(4)
    )
    assert pair_scores.mean() == pytest.approx(0.899749, abs=1e-6)
    assert singleton_scores[0] == 0


def test_stored_model_silhouette_matches_brute_force(result, sample):
    sql = """
        SELECT ledger_id, model_row_no, list(x / scale ORDER BY category_no) AS point
        FROM stored_model_terms
        JOIN stored_model_scoring USING (ledger_id, day, model_row_no)
        GROUP BY ledger_id, day, model_row_no
    """
    days_by_ledger = dict(list(select(sample, sql).to_pandas().groupby("ledger_id")))
    actual = result("stored_model_silhouette").to_pylist()
    assert len(actual) == len(days_by_ledger)
    for row in actual:
        days = days_by_ledger[row["ledger_id"]]
        assert (row["day_count"], row["cluster_count"]) == (
            len(days),
            days.model_row_no.nunique(),
        )
        if row["cluster_count"] == 1:
            assert row["silhouette"] is None
        else:
            expected = brute_force.silhouette(
                np.stack(days.point), days.model_row_no.to_numpy()
            )
            assert row["silhouette"] == pytest.approx(expected, abs=1e-9)


def test_approximate_silhouette_is_within_tolerance_of_exact(result):
    estimated = result("approx_stored_model_silhouette")
    exact = result("stored_model_silhouette")
    assert_same_rows(estimated, exact, tolerance=0.02)
