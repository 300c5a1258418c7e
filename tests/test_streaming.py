"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.skew import ROWS_PER_BLOCK
from ledgerloom.sources import tables
from ledgerloom.sources.batches import ledger_bucket
from ledgerloom.streaming import live, synced
from ledgerloom.streaming.job import StreamContext
from ledgerloom.vocabulary import BALANCE_GOAL, EXPENSE
from tests.builders import append_input_file, money, corrupt_partition_files, values
from tests.compare import (
    assert_rank_error_within,
    assert_same_rows,
    load_sorted_amounts,
    run_reference_query,
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = next(output_dir.glob("*/checkpoint/commits"))
    last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_no),
        *commits_dir.glob(f".{last_batch_no}.crc"),
    ]:
        path.unlink()


def run_in_pieces(spark, sample, folder: Path, start, table: tables.InputTable):
    """Stream a table in random order as three micro-batches, with a crash and replay after the first."""
    for static_table in (tables.PARAM_ROWS, tables.GOAL_ROWS, tables.CENTROID_ROWS):
        append_input_file(
            folder, static_table, pq.read_table(static_table.path(sample))
        )
    rows = pq.read_table(table.path(sample))
    order = np.random.default_rng(13).permutation(len(rows))
    first_batch, second_batch, late_batch = (
        rows.take(indices) for indices in np.split(order, [len(rows) // 2, -9])
    )
    context = StreamContext(spark, str(folder), str(folder / "out"), files_per_batch=1)

    append_input_file(folder, table, first_batch)
    start(context).catch_up()
    delete_last_commit(folder / "out")
    append_input_file(folder, table, second_batch)
    append_input_file(folder, table, late_batch)
    return start(context).catch_up().toArrow()


JOBS = {
    "stream_ledger_ingest": (synced.ingest, tables.LEDGER_ROWS),
    "stream_monthly_balance": (synced.monthly_balances, tables.LEDGER_ROWS),
    "stream_event_threshold": (synced.event_thresholds, tables.LEDGER_ROWS),
    "stream_low_spend_streak": (synced.low_spend_streaks, tables.LEDGER_ROWS),
    "stream_daily_spend": (live.daily_spend, tables.LIVE_ENTRIES),
    "stream_large_event_alerts": (live.large_event_alerts, tables.LIVE_ENTRIES),
    "stream_day_patterns": (live.day_patterns, tables.LIVE_ENTRIES),
    "stream_goal_progress": (
        partial(live.goal_progress, month=date(2025, 7, 1)),
        tables.LIVE_ENTRIES,
    ),
}


@pytest.fixture(scope="module")
def in_pieces(spark, sample, tmp_path_factory):
    """Run all jobs concurrently via `run_in_pieces` and return a function from job name to output."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                run_in_pieces, spark, sample, tmp_path_factory.mktemp(name), *job
            )
            for name, job in JOBS.items()
        }
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"stream_event_threshold"}))
def test_rows_are_processed_exactly_once(in_pieces, sample, name):
    assert_same_rows(in_pieces(name), run_reference_query(sample, name))


def test_streaming_thresholds_have_bounded_rank_error(in_pieces, sample, result):
    amounts_by_ledger = load_sorted_amounts(sample)
    for estimates in (
        in_pieces("stream_event_threshold"),
        result("stream_event_threshold"),
    ):
        assert len(estimates) == len(amounts_by_ledger)
        for row in estimates.to_pylist():
            amounts = amounts_by_ledger[row["ledger_id"]]
            assert (row["expense_count"], float(row["max_amount"])) == (
                len(amounts),
                amounts[-1],
            )
            assert_rank_error_within(row["threshold"], amounts, 0.005)


def expense(ledger_id: int, day: str, amount: int, row_no: int = 1) -> list[tuple]:
    return [(ledger_id, row_no, day, EXPENSE, "meals", str(amount))]


def test_streak_status_is_deleted_when_no_habitual_days_remain(spark, tmp_path):
    context = StreamContext(
        spark, str(tmp_path), str(tmp_path / "out"), compact_every=2
    )

    def ingest_and_get_ledger_ids(rows):
        append_input_file(tmp_path, tables.LEDGER_ROWS, rows)
        return values(synced.low_spend_streaks(context).catch_up(), "ledger_id")

    assert ingest_and_get_ledger_ids(expense(1, "2025-06-01", 100, ROWS_PER_BLOCK)) == [
        (1,)
    ]
    assert ingest_and_get_ledger_ids(expense(1, "", 10)) == []
    delete_last_commit(tmp_path / "out")
    assert ingest_and_get_ledger_ids(expense(2, "2025-06-01", 5, ROWS_PER_BLOCK)) == [
        (2,)
    ]
    assert len(list(tmp_path.glob("out/*/*/full/batch_no=2"))) == 2


def test_overflow_rows_are_read_only_for_affected_buckets(spark, tmp_path):
    context = StreamContext(spark, str(tmp_path), str(tmp_path / "out"))
    append_input_file(
        tmp_path, tables.LEDGER_ROWS, expense(1, "2025-06-01", 7, ROWS_PER_BLOCK)
    )
    append_input_file(
        tmp_path, tables.LEDGER_ROWS, expense(2, "2025-06-01", 9, ROWS_PER_BLOCK)
    )
    synced.low_spend_streaks(context).catch_up()
    bucket = spark.range(1, 2).toDF("ledger_id").select(ledger_bucket()).first()[0]
    corrupt_partition_files(tmp_path / "out", f"part={bucket}")
    other_ledger_rows = [
        row for n in range(2, 100) for row in expense(n, "2025-06-01", 9)
    ]
    append_input_file(tmp_path, tables.LEDGER_ROWS, other_ledger_rows)
    status = synced.low_spend_streaks(context).catch_up()
    assert values(status, "ledger_id", "amount")[:3] == [(1, 7), (2, 18), (3, 9)]


@pytest.mark.parametrize("name", ["stream_low_spend_streak", "stream_goal_progress"])
def test_batch_updates_state_only_for_affected_ledgers(spark, tmp_path, name):
    def make_rows(ledger_ids: range) -> list[tuple]:
        if table == tables.LEDGER_ROWS:
            return [row for n in ledger_ids for row in expense(n, "2025-07-01", 5)]
        return [
            (n, None, date(2025, 7, 1), EXPENSE, "meals", money(5)) for n in ledger_ids
        ]

    (start, table), context = JOBS[name], StreamContext(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    append_input_file(tmp_path, tables.PARAM_ROWS, [])
    append_input_file(
        tmp_path, tables.GOAL_ROWS, [(n, 1, BALANCE_GOAL) for n in range(2000)]
    )
    append_input_file(tmp_path, table, make_rows(range(2000)))
    start(context).catch_up()
    append_input_file(tmp_path, table, make_rows(range(0, 2000, 100)))
    job = start(context)
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert state_metrics.numRowsUpdated == state_metrics.numRowsTotal / 100
    value_col = "amount" if table == tables.LEDGER_ROWS else "progress_value"
    assert dict(job.table().groupBy(F.abs(value_col)).count().collect()) == {
        5: 1980,
        10: 20,
    }
