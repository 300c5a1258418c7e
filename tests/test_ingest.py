"""Tests for CSV ingestion, worksheet imports and the data quality audit. All data is synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerloom.plans import ingest
from ledgerloom.sources.csv_exports import read_csv_exports
from ledgerloom.sources.tables import InputError
from tests.builders import values
from tests.compare import assert_same_rows, run_reference_query
from tests.sample import CONSTANT, WEEKLY

HEADER = ["ledger_id", "row_no", "Date", "Type", "Category", "Amount", "Memo"]


def write_csv(path: Path, rows, line_end="\n", encoding="utf-8") -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_characters_round_trip_through_csv(spark, tmp_path, line_end):
    cells = [
        ' "hi", ',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "",
        "#note",
        '"',
        "ledger_id",
    ]
    cells += ["lone\rcr", "\r", "\r\n"]
    rows = [
        [1, n, "2025/6/1", cell, " 🍰 ", "NT$1,200", cell]
        for n, cell in enumerate(cells)
    ]
    write_csv(tmp_path / "in" / "a.csv", [HEADER, *rows, []], line_end)
    df = ingest.ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert values(
        df, "row_no", "day", "txn_type", "category", "amount", "txn_month"
    ) == [
        (n, date(2025, 6, 1), cell, "🍰", 1200, "2025-06")
        for n, cell in enumerate(cells)
    ]


def test_ingests_files_with_different_layouts(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "a b.csv", [HEADER, [1, 1, "2025-05-02", "x", "c", "1", ""]]
    )
    reversed_layout = [HEADER[-2::-1], ["2", "c", "x", "someday", 2, 1]]
    write_csv(
        tmp_path / "in" / "b.csv",
        reversed_layout,
        line_end="\r\n",
        encoding="utf-8-sig",
    )
    write_csv(tmp_path / "in" / "c.csv", [HEADER])
    df = ingest.ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert values(df, "row_no", "amount", "txn_month") == [
        (1, 1, "2025-05"),
        (2, 2, "undated"),
    ]


def test_strips_line_terminator_from_last_field(spark, tmp_path):
    header = ["Amount", "ledger_id", "row_no", "Date", "Category", "Type"]
    write_csv(
        tmp_path / "a.csv",
        [header, ["", 1, 1, "", "", "x"], ["", 1, 2, "", "", "a,b"]],
        "\r\n",
    )
    assert values(read_csv_exports(spark, str(tmp_path)), "txn_type") == [
        ("a,b",),
        ("x",),
    ]


def test_accepts_ragged_rows_but_raises_on_invalid_ledger_id(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        [HEADER[:6], [1, 1, "d"], [1, 2, "d", "t", "c", "5", "surplus"]],
    )
    assert values(
        read_csv_exports(spark, str(tmp_path)), "row_no", "txn_date", "amount"
    ) == [
        (1, "d", None),
        (2, "d", "5"),
    ]
    write_csv(tmp_path / "b.csv", [HEADER[:6], ["one", 3]])
    with pytest.raises(SparkRuntimeException, match="no readable ledger_id in .*b.csv"):
        read_csv_exports(spark, str(tmp_path)).collect()


def test_rerun_removes_stale_month_partitions(spark, tmp_path):
    for day in ("2025-05-02", "2025-06-02"):
        write_csv(tmp_path / "in" / "a.csv", [HEADER, [1, 1, day, "x", "c", "1", ""]])
        ingest.ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [path.name for path in tmp_path.glob("out/*/txn_month=*")] == [
        "txn_month=2025-06"
    ]


@pytest.mark.parametrize("header", [HEADER[:5], [*HEADER, "Amount"], ["no", "header"]])
def test_invalid_header_fails_ingest_before_any_write(spark, tmp_path, header):
    write_csv(
        tmp_path / "in" / "a.csv",
        [HEADER, [1, 1, "2025-05-02", "x", "c", "1", "long " * 99]],
    )
    write_csv(tmp_path / "in" / "b.csv", [header])
    with pytest.raises(InputError, match="b.csv.*Amount"):
        ingest.ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_quarantine_lists_missing_and_duplicate_columns(spark, sample, tmp_path):
    ingest.import_sheets(spark, sample, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_sheets")).filter(
        "ledger_id > 9000"
    )
    assert values(
        quarantined_df, "ledger_id", "missing_columns", "doubled_columns"
    ) == [
        *[(CONSTANT, ["Date", "Type", "Category", "Amount"], [])] * 2,
        *[(WEEKLY, ["Date"], ["Amount"])] * 2,
    ]


def test_audit_lists_unparseable_rows_with_reason(spark, sample, tmp_path):
    ingest.audit_quality(spark, sample, str(tmp_path))
    unparseable_df = spark.read.parquet(str(tmp_path / "unreadable_rows"))
    assert_same_rows(
        unparseable_df.toArrow(), run_reference_query(sample, "unreadable_rows")
    )
