"""End-to-end tests for the calibration, monthly close and report jobs."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from ledgerloom.plans import close, ingest, report
from ledgerloom.plans.run import Run
from ledgerloom.queries.inputs import AS_OF
from ledgerloom.queries.statements import statement
from ledgerloom.sources import tables
from ledgerloom.sources.tables import InputError
from ledgerloom.vocabulary import LEVEL_PARAM, THRESHOLD_PARAM
from tests.builders import append_input_file
from tests.compare import (
    INPUT_TABLES,
    assert_same_rows,
    connect_duckdb,
    select,
    run_reference_query,
)

NEXT_MONTH = datetime(2025, 8, 3, 6)


def written(run: Run, name: str):
    return run.latest(name).toArrow()


def list_part_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def index_by_ledger(table) -> pd.DataFrame:
    return table.to_pandas().set_index("ledger_id").sort_index()


def test_close_from_typed_table_matches_query_results(spark, sample, result, tmp_path):
    ingest.ingest_rows(spark, sample, str(tmp_path))
    run = Run(spark, sample, str(tmp_path), AS_OF, typed=str(tmp_path))
    assert_same_rows(close.close_month(run).toArrow(), result("monthly_close"))
    assert_same_rows(written(run, "goal_rows"), result("monthly_goals"))
    for name in (
        "monthly_advice",
        "top_categories",
        "trend_series",
        "correlation_heatmap",
        "stored_model_comparison",
        "stored_coefficient_ranking",
        "stored_pattern_shares",
        "outlook_sections",
    ):
        assert_same_rows(written(run, name), result(name))


def copy_sample_without(
    sample, target_dir: Path, table: tables.InputTable, drop_column: str | None
) -> str:
    """Copy the sample, omitting `drop_column` from `table`, or the whole table if it is None."""
    for input_table in INPUT_TABLES:
        rows = pq.read_table(input_table.path(sample))
        if input_table != table:
            append_input_file(target_dir, input_table, rows)
        elif drop_column:
            append_input_file(target_dir, input_table, rows.drop_columns(drop_column))
    return str(target_dir)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (close.close_month, tables.CENTROID_ROWS, None),
        (close.close_month, tables.GOAL_ROWS, "goal_no"),
        (report.write_reports, tables.DIAGNOSTIC_ROWS, None),
    ],
)
def test_invalid_input_fails_job_before_any_write(
    spark, sample, tmp_path, job, table, column
):
    source = copy_sample_without(sample, tmp_path / "source", table, column)
    with pytest.raises(InputError, match=column or table.name):
        job(Run(spark, source, str(tmp_path / "out"), AS_OF))
    assert not (tmp_path / "out").exists()


def test_renew_goals_creates_missing_table_and_is_idempotent(
    spark, sample, result, tmp_path
):
    source = copy_sample_without(sample, tmp_path / "source", tables.GOAL_ROWS, None)
    run = Run(spark, source, str(tmp_path / "out"), AS_OF)
    expected = result("monthly_goals").filter(pc.field("is_displayed").is_valid())
    for _ in range(2):
        assert_same_rows(close.renew_goals(run).toArrow(), expected)


def test_table_of_contents_lists_row_count_per_block(result):
    sources = {
        "summary": result("monthly_balance"),
        "advice": result("monthly_advice"),
        "ranking": result("top_categories"),
        "goals": result("monthly_goals").filter(pc.field("is_displayed").is_valid()),
        "outlook": result("outlook_sections"),
        "overview": result("monthly_close"),
        "trend": result("trend_series"),
        "errors": result("stored_model_comparison"),
        "coefficients": result("stored_coefficient_ranking"),
        "heatmap": result("correlation_heatmap"),
        "patterns": result("stored_pattern_shares"),
    }
    counts = {
        name: index_by_ledger(rows).index.value_counts()
        for name, rows in sources.items()
    }
    expected = [
        (ledger_id, block_no, name, counts[name][ledger_id], "2025-06")
        for ledger_id in counts["summary"].index
        for block_no, name in enumerate(
            [n for n in counts if ledger_id in counts[n]], start=1
        )
    ]
    actual = result("monthly_report_bundles").to_pandas().itertuples(index=False)
    assert sorted(actual) == sorted(expected)


def test_reports_preserve_order_and_overwrite_only_target_month(
    spark, sample, tmp_path
):
    for month in ("2025-05", "2025-06"):
        (tmp_path / "reports" / month).mkdir(parents=True)
        (tmp_path / "reports" / month / "part-old.json").write_text(
            '{"ledger_id": -1}\n'
        )
    report.write_reports(Run(spark, sample, str(tmp_path), AS_OF))

    assert (tmp_path / "reports" / "2025-05" / "part-old.json").exists()
    part_files = list_part_files(tmp_path / "reports" / "2025-06")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    assert len(records) == run_reference_query(sample, "all_ledgers").num_rows
    for record in records:
        assert list(record)[2:] == [
            name for name in report.REPORT_BLOCKS if name in record
        ]
        for name, (_, sort_fields) in report.REPORT_BLOCKS.items():
            sort_keys = [
                [item[field] for field in sort_fields] for item in record.get(name, [])
            ]
            assert sort_keys == sorted(sort_keys)
