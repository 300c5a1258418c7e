"""Tests for exactly-once batch writes, snapshots, and the shared scratch directory."""

import re
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ledgerloom.plans import history
from ledgerloom.sources import scratch, tables
from ledgerloom.sources.batches import KeyedTable
from ledgerloom.sources.snapshots import SnapshotStore
from tests.builders import append_input_file, sheet, corrupt_partition_files, values
from tests.compare import assert_same_rows, run_reference_query

KEY_VALUE_SCHEMA = "key string, value int"


def test_keyed_table_returns_latest_rows_after_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_every=3,
    )
    assert table.read().count() == 0
    expected = {}
    for batch_no in (8, 9, 10, 10, 11, 11, 12):
        updates = {"every": batch_no, f"only {batch_no}": batch_no}
        table.upsert(spark.createDataFrame(updates.items(), KEY_VALUE_SCHEMA), batch_no)
        expected |= updates
        assert values(table.read(), "key", "value") == sorted(expected.items())
    assert [path.name for path in (tmp_path / "full").iterdir()] == ["batch_no=11"]

    for compacted_batch_no in (8, 9, 10):
        (tmp_path / "changes" / f"batch_no={compacted_batch_no}" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == expected
    assert dict(table.read(before=11).collect())["every"] == 10


def test_deleted_key_stays_deleted_after_compaction_until_reinserted(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_every=2,
    )
    changes = [("a", 1, False), ("a", None, True), ("b", 2, False), ("a", 3, False)]
    states = []
    for batch_no, change in enumerate(changes):
        table.upsert(
            spark.createDataFrame([change], f"{KEY_VALUE_SCHEMA}, is_deleted boolean"),
            batch_no,
        )
        states.append(dict(table.read().collect()))
    assert states == [{"a": 1}, {}, {"b": 2}, {"a": 3, "b": 2}]


def test_merge_prunes_unaffected_month_partitions(spark, tmp_path, capsys):
    def make_batch(*days):
        rows = [
            (1, n, day, "", "", "10", datetime(2025, 7, 1))
            for n, day in enumerate(days)
        ]
        return sheet(spark, tables.SYNCED_LEDGER_ROWS, rows)

    table = history.totals_table(spark, str(tmp_path))
    history.merge_batch(table, make_batch("1970-01-05", "1970-02-05"), 0)
    corrupt_partition_files(tmp_path, "part=0")
    history.merge_batch(table, make_batch("1970-02-09"), 1)
    february_totals = table.read(matching=table.changes.read([1]).select("month_start"))
    assert values(february_totals, "month_start", "amount", "txn_count") == [
        (date(1970, 2, 1), 20, 2)
    ]
    february_totals.explain("formatted")
    assert re.search(r"PartitionFilters: .*part#\d+ = 31", capsys.readouterr().out)


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), 0)
    uncommitted_dir = tmp_path / "changes" / "batch_no=1"
    uncommitted_dir.mkdir()
    pq.write_table(
        spark.createDataFrame([("a", 2)], KEY_VALUE_SCHEMA).toArrow(),
        uncommitted_dir / "part.parquet",
    )
    assert values(table.read(), "key", "value") == [("a", 1)]


def test_overwriting_with_smaller_snapshot_leaves_no_stale_rows(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    june = date(2025, 6, 3)
    july = date(2025, 7, 3)
    assert snapshots.newest("numbers") is None
    for run_date, row_count in ((june, 5), (july, 30), (july, 2)):
        snapshots.write("numbers", run_date, spark.range(row_count))
    assert snapshots.newest("numbers").count() == 2
    assert snapshots.newest("numbers", through=date(2025, 7, 2)).count() == 5


def test_totals_match_reference_when_merge_resumes_mid_month(spark, sample, tmp_path):
    rows = pq.read_table(tables.LEDGER_ROWS.path(sample))
    is_before_cutoff = pc.field("synced_at") < datetime(2025, 5, 17)

    def run_merge():
        output_dir = str(tmp_path / "out")
        return history.merge_monthly_totals(
            spark, str(tmp_path), output_dir, date(2025, 4, 1)
        )

    for predicate in (is_before_cutoff, ~is_before_cutoff):
        append_input_file(tmp_path, tables.LEDGER_ROWS, rows.filter(predicate))
        assert_same_rows(
            run_merge().toArrow(), run_reference_query(tmp_path, "monthly_totals_merge")
        )
    assert_same_rows(
        run_merge().toArrow(), run_reference_query(sample, "monthly_totals_merge")
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
