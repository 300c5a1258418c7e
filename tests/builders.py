"""Helpers for building small test inputs."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom import Settings
from ledgerloom.operators import categories, spending
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import materialize
from ledgerloom.vocabulary import EXPENSE

MONDAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def money(amount) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def day(offset: int) -> date:
    """Return the date `offset` days after `MONDAY`."""
    return MONDAY + timedelta(days=int(offset))


def make_arrow_table(table: tables.InputTable, rows) -> pa.Table:
    """Build an Arrow table from tuples, using an input table's schema."""
    columns = dict(column.split() for column in table.columns.split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def append_input_file(
    base_dir, table: tables.InputTable, rows: pa.Table | list[tuple]
) -> None:
    """Append rows to an input table as a new Parquet file in its directory."""
    rows = make_arrow_table(table, rows) if isinstance(rows, list) else rows
    path = Path(table.path(str(base_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path / f"part-{len(list(path.iterdir())):03}.parquet")


def corrupt_partition_files(base_dir: Path, partition: str) -> None:
    """Overwrite a partition's files with invalid bytes so that any read of them fails."""
    paths = list(base_dir.rglob(f"{partition}/part-*"))
    assert paths
    for path in paths:
        path.write_bytes(b"junk")


def expenses(spark, rows):
    """Build typed transactions from (ledger ID, day offset or None, category, amount) tuples."""
    typed_rows = [
        (
            ledger_id,
            row_no,
            (
                None
                if offset is None
                else datetime.combine(day(offset), datetime.min.time())
            ),
            None if offset is None else day(offset),
            EXPENSE,
            category,
            money(amount),
        )
        for row_no, (ledger_id, offset, category, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(
        make_arrow_table(tables.TRANSACTIONS, typed_rows)
    ).drop("txn_month")


def sheet(spark, table: tables.InputTable, rows):
    """Build a DataFrame with an input table's schema; short tuples are padded with nulls."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_daily_series(spark, *series):
    """Build gap-filled daily spending from one list of amounts per ledger; IDs start at 0."""
    rows = [
        (ledger_id, offset, "meals", amount)
        for ledger_id, amounts in enumerate(series)
        for offset, amount in enumerate(amounts)
        if amount is not None
    ]
    return spending.daily_spend(spending.day_totals(expenses(spark, rows)))


def values(df, *columns):
    """Collect the given columns of a DataFrame as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_category_matrix(spark, *ledgers):
    """Build a category matrix from one day-by-category array per ledger; zero means no expense."""
    rows = [
        (ledger_id, offset, f"c{category_idx:03}", amount)
        for ledger_id, amounts in enumerate(ledgers)
        for (offset, category_idx), amount in np.ndenumerate(amounts)
        if amount
    ]
    category_days = categories.aggregate_category_days(expenses(spark, rows))
    histories = categories.build_category_histories(
        category_days, Settings(min_category_count=1)
    )
    return materialize(categories.build_category_matrix(histories))
