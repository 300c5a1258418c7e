"""Tests for parsing cell values. All malformed inputs are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import parsing
from ledgerloom.functions.parsing import parse_amount, parse_number, parse_timestamp
from ledgerloom.functions.text import WHITE_SPACE, trimmed
from tests.builders import money
from tests.sample import NO_BREAK_SPACE, WIDE_SPACE, ZERO_WIDTH_SPACE


def read(spark, parser, cells) -> dict:
    df = spark.createDataFrame(pa.table({"cell": pa.array(list(cells), pa.string())}))
    return dict(df.select("cell", parser("cell")).collect())


def test_parses_valid_amounts(spark):
    expected = {
        "NT$1,200": 1200,
        " 80 ": 80,
        "-$50": -50,
        "+80": 80,
        ".5": "0.5",
        "70.": 70,
        "2e2": 200,
        "4T5": 45,
        f"1{WIDE_SPACE}2{NO_BREAK_SPACE}": 12,
        "64.125": "64.13",
        "-64.125": "-64.13",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 50 + "7": 7,
        "1e-999999999": 0,
        "0e99": 0,
    }
    assert read(spark, parse_amount, expected) == {
        k: money(v) for k, v in expected.items()
    }


def test_invalid_amounts_parse_to_null(spark):
    malformed = [
        None,
        "",
        "(260)",
        "nt$45",
        "30d",
        "NaN",
        "inf",
        "１２",
        "−5",
        "-",
        ".",
        "1e",
        "80+45",
    ]
    too_large = ["1e16", "9999999999999999.995", "1" * 22, "1e999999999"]
    assert set(read(spark, parse_amount, malformed + too_large).values()) == {None}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("0123456789" * 3 + "..,-+e $NTd", max_size=7),
        min_size=150,
        max_size=150,
    )
)
def test_parse_amount_matches_decimal_reference(spark, cells):
    def parse_with_decimal(cell):
        text = re.sub(r"[NT$, ]", "", cell)
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text)
        if not is_number or abs(float(text)) >= 1e16:
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=40))

    assert read(spark, parse_amount, cells) == {
        cell: parse_with_decimal(cell) for cell in cells
    }


def test_parses_valid_timestamps(spark):
    expected = {
        "2025-03-07": datetime(2025, 3, 7),
        "2025/3/7": datetime(2025, 3, 7),
        f"{WIDE_SPACE}2025/3-07 9:05\n": datetime(2025, 3, 7, 9, 5),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31": datetime(2261, 12, 31),
    }
    assert read(spark, parse_timestamp, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    bad_dates = [
        None,
        "",
        "2025-02-29",
        "2025-13-01",
        "2025-03",
        "3/7",
        "45723",
        "2025年3月7日",
    ]
    bad_times = [
        f"2025-03-07{time}"
        for time in (" 24:00", " 9:5", " 9:05:60", "  9:05", " 9:05Z")
    ]
    assert set(read(spark, parse_timestamp, bad_dates + bad_times).values()) == {None}


def test_parse_timestamp_accepts_only_years_1678_to_2261(spark):
    parsed = read(
        spark, parse_timestamp, (f"{year:04}-01-01" for year in range(10_000))
    )
    assert sorted(ts.year for ts in parsed.values() if ts) == list(range(1678, 2262))


def test_parse_number_accepts_only_unformatted_numbers(spark):
    valid = {" 1.2e1\t": 12.0, "-0": 0.0, "+.5": 0.5, "1e-30": 1e-30, "633.1": 633.1}
    invalid = dict.fromkeys(
        [None, "", "1,250.0", "$480", "12%", "3d", "nan", "inf", "1 2", "1e16"]
    )
    assert read(spark, parse_number, valid | invalid) == valid | invalid


def test_trims_only_leading_and_trailing_whitespace(spark):
    expected = {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        WHITE_SPACE: "",
        None: "",
        f"{ZERO_WIDTH_SPACE}🍰": f"{ZERO_WIDTH_SPACE}🍰",
    }
    assert read(spark, trimmed, expected) == expected


def test_fast_path_matches_full_regex_parsing(spark, monkeypatch):
    amounts = ["0", "70.", "007.5", "12.34", "9" * 16, "9" * 14 + ".99"]
    dates = [
        "2025/3/7",
        "2025-03/09",
        "2024-02-29",
        "2025-02-29",
        "2025-0-1",
        "2099-12-31",
    ]
    cases = {parse_amount: amounts, parse_timestamp: dates}
    padded = {
        parse: read(spark, parse, [f" {c}" for c in cells])
        for parse, cells in cases.items()
    }
    monkeypatch.setattr(parsing, "_matching", lambda *_: F.lit(None).cast("string"))
    for parse, cells in cases.items():
        assert read(spark, parse, cells) == {
            cell: padded[parse][f" {cell}"] for cell in cells
        }
