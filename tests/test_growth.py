"""Tests that work is not recomputed, task counts scale with input, and jobs clean up."""

import re
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from ledgerloom.functions.dates import local_timestamp_lit
from ledgerloom.kernels import kmeans
from ledgerloom.operators import (
    cleaning,
    day_vectors,
    event_backtest,
    features,
    forecasting,
    parameters,
    patterns,
    skew,
    spending,
)
from ledgerloom.plans import report, resync
from ledgerloom.plans.analysis import SharedAnalysis
from ledgerloom.plans.run import Run
from ledgerloom.queries.catalog import catalog
from ledgerloom.queries.inputs import AS_OF
from ledgerloom.session import run_concurrently, session_option
from ledgerloom.sources import scratch, tables
from ledgerloom.vocabulary import EXPENSE
from tests.builders import (
    append_input_file,
    make_daily_series,
    day,
    expenses,
    make_category_matrix,
    sheet,
)
from tests.compare import assert_same_rows

# Synthetic expenses for two ledgers; the first has three times as many rows as the second.
EXPENSE_ROWS = [(n % 4 // 3, n % 70, f"c{n % 3}", n * 7 % 90) for n in range(600)]
RAW_LEDGER_ROWS = [
    (ledger_id, row_no, str(day(offset)), EXPENSE, category, str(amount))
    for row_no, (ledger_id, offset, category, amount) in enumerate(EXPENSE_ROWS)
]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def list_scratch_entries(spark) -> set[Path]:
    return set(Path(scratch.get_checkpoint_dir(spark).removeprefix("file:")).iterdir())


def patch_task_size_limits(monkeypatch) -> None:
    """Lower the size limits so 600 rows need 12 tasks and the first ledger exceeds one block."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 200)


@pytest.fixture
def run(spark, tmp_path) -> Run:
    append_input_file(tmp_path, tables.LEDGER_ROWS, RAW_LEDGER_ROWS)
    for name in ("PARAM", "METRIC", "CENTROID", "DIAGNOSTIC", "OUTLOOK"):
        append_input_file(tmp_path, getattr(tables, f"{name}_ROWS"), [])
    return Run(spark, str(tmp_path), str(tmp_path / "output"), AS_OF)


def test_job_storage_removes_only_its_own_checkpoints(spark):
    existing_df = scratch.materialize(spark.range(3))
    entries_before = list_scratch_entries(spark)
    with scratch.job_storage(spark):
        with scratch.job_storage(spark):
            (job_df,) = run_concurrently(
                spark, [lambda: scratch.materialize(existing_df)]
            )
        assert job_df.count() == 3
        assert list_scratch_entries(spark) - entries_before
    assert not list_scratch_entries(spark) - entries_before
    assert existing_df.count() == 3


def test_digest_is_unchanged_when_repartitioned_without_broadcast(spark, monkeypatch):
    expenses_df = expenses(
        spark, [*EXPENSE_ROWS, (0, None, "c0", 5), (2, None, "c0", 5)]
    )
    entries_before = list_scratch_entries(spark)
    with scratch.job_storage(spark):
        expected = SharedAnalysis(expenses_df).digest.collect()
        patch_task_size_limits(monkeypatch)
        monkeypatch.setattr(skew, "DEFAULT_BROADCAST_BYTES", -1)
        with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            actual = SharedAnalysis(expenses_df).digest.collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not list_scratch_entries(spark) - entries_before


def test_scalers_are_computed_from_day_arrays_without_aggregation(spark, capsys):
    amounts = np.arange(1, 125) % 17 + 1
    df = features.model_rows(features.with_features(make_daily_series(spark, amounts)))
    folds_df = forecasting.walk_forward_folds(df).withColumn(
        "level", df.ledger_id + 0.1
    )
    models_df = forecasting.fit_folds(folds_df, predictors=["amount", "level"])
    assert "stddev_pop" not in get_query_plan(models_df, capsys)
    amount_scaler, level_scaler = models_df.first().scalers
    assert amount_scaler[:2] == pytest.approx(
        (amounts[4:94].mean(), amounts[4:94].std())
    )
    assert (amount_scaler.is_constant, *level_scaler) == (False, 0.1, 1.0, True)


def test_merged_sheet_is_not_recomputed_downstream(spark, run, capsys):
    snapshot_df = sheet(spark, tables.CENTROID_ROWS, [(0, 1, ["a", "b"])])
    run.snapshots.write(tables.CENTROID_ROWS.name, date(2025, 6, 3), snapshot_df)
    merged_df = run.current(tables.CENTROID_ROWS)
    assert "Join" not in get_query_plan(merged_df, capsys)
    assert merged_df.collect() == snapshot_df.collect()


def test_batched_lloyd_step_assigns_ties_to_first_centroid():
    points = np.array([[-2.0], [0], [2]])
    weights = np.array([1.0, 5, 1])
    centroids = np.array([[[-2.0, -2], [2, 0], [0, 2]]])
    active_mask = np.array([[True, True], [True, True], [False, True]])
    totals, sizes = kmeans._LloydStep(points, weights, active_mask.size)(
        centroids, active_mask
    )
    assert sizes.T.tolist() == [[6, 1, 0], [1, 5, 1]]
    assert totals[0].T.tolist() == [[-2, 2, 0], [-2, 0, 2]]


def test_resync_diff_prunes_columns_and_scales_partition_count(
    spark, tmp_path, monkeypatch
):
    def spy_spread(*args, **kwargs):
        captured_dfs.append(skew.spread(*args, **kwargs))
        return captured_dfs[-1]

    captured_dfs = []
    patch_task_size_limits(monkeypatch)
    monkeypatch.setattr(resync, "spread", spy_spread)
    resync.apply_fetch(
        sheet(spark, tables.LEDGER_ROWS, RAW_LEDGER_ROWS), str(tmp_path), 1
    )
    (month,) = resync.resync(
        sheet(spark, tables.LEDGER_ROWS, RAW_LEDGER_ROWS[:-1]), tmp_path, 2
    ).collect()
    assert (month.deleted_rows, month.new_balance - month.old_balance) == (
        1,
        EXPENSE_ROWS[-1][-1],
    )
    assert [df.rdd.getNumPartitions() for df in captured_dfs] == [12, 12, 13, 13]
    assert not any("day:" in df.schema.simpleString() for df in captured_dfs)


def test_reports_remain_readable_after_scratch_cleanup(spark, run, monkeypatch):
    monkeypatch.setattr(
        report, "report_records", lambda _: scratch.materialize(spark.range(3))
    )
    entries_before = list_scratch_entries(spark)
    assert report.write_reports(run).count() == 3
    assert not list_scratch_entries(spark) - entries_before


def test_event_backtest_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    expected = event_backtest.backtest_events(expenses(spark, EXPENSE_ROWS)).toArrow()
    patch_task_size_limits(monkeypatch)
    actual_df = event_backtest.backtest_events(expenses(spark, EXPENSE_ROWS))
    partition_counts = re.findall(
        r"block#\d+, (\d+)\), REPARTITION_BY_NUM", get_query_plan(actual_df, capsys)
    )
    assert min(map(int, partition_counts)) > 4
    assert_same_rows(actual_df.toArrow(), expected)


def test_rotates_only_ledgers_with_more_categories_than_days(spark):
    amounts = np.random.default_rng(3).integers(1, 500, (9, 3))
    matrix_df = make_category_matrix(spark, amounts, amounts.T)
    slabs_df = day_vectors.apply_to_slabs(
        matrix_df, lambda table: table.select([0]), "ledger_id bigint"
    )
    assert sorted(row.ledger_id for row in slabs_df.collect()) == [0, 0, 0, 1]


@pytest.mark.parametrize(
    "name",
    [
        "latest_pattern",
        "cluster_count_selection",
        "approx_stored_model_silhouette",
        "day_clusters",
    ],
)
def test_pattern_queries_join_small_threshold_table_without_sorting(
    spark, run, monkeypatch, name
):
    monkeypatch.setattr(
        spending, "join_block_facts", lambda *_: pytest.fail("expenses sorted")
    )
    assert "ledger_id" in catalog()[name](spark, run.source).columns


def test_compute_centroids_shuffles_amounts_only_as_cents(spark, capsys):
    matrix_df = make_category_matrix(spark, np.array([[1, 2], [3, 4], [5, 6]]))
    best_df = spark.range(1).selectExpr(
        "id AS ledger_id", "2 AS k", "array(0, 0, 1) AS labels"
    )
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        centroids_df = patterns.compute_centroids(matrix_df, best_df)
        assert not re.search(
            r"Exchange\nInput .*amounts#", get_query_plan(centroids_df, capsys)
        )
    assert sorted(row.latest_amount for row in centroids_df.collect()) == [5, 5, 6, 6]


def test_threshold_replay_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    expenses_df = expenses(spark, EXPENSE_ROWS)
    sync_time = AS_OF - timedelta(days=450)
    expenses_df = expenses_df.withColumn("synced_at", expenses_df.ts)
    expected = parameters.replay_thresholds(
        expenses_df, local_timestamp_lit(sync_time)
    ).toArrow()
    patch_task_size_limits(monkeypatch)
    actual_df = parameters.replay_thresholds(
        expenses_df, local_timestamp_lit(sync_time)
    )
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(actual_df, capsys)
    )
    assert min(map(int, partition_counts)) > 4
    assert_same_rows(actual_df.toArrow(), expected)


def test_quality_report_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    patch_task_size_limits(monkeypatch)
    report_df = cleaning.quality_report(
        sheet(spark, tables.LEDGER_ROWS, RAW_LEDGER_ROWS[:300] * 2)
    )
    assert "12), REPARTITION_BY_NUM" in get_query_plan(report_df, capsys)
    actual = report_df.select("ledger_id", "row_count", "repeated_entries").collect()
    assert sorted(actual) == [(0, 450, 225), (1, 150, 75)]
