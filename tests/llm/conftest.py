"""Fixtures for sample corpora and for disabling broadcast joins."""

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators.skew import BROADCAST_LIMIT_CONF


@pytest.fixture(scope="session")
def corpus(data_folder) -> str:
    """Return a directory with 1,000 documents, their labels, pages and a benchmark."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def column_of(corpus):
    """Return a function that reads a column of a corpus table as a dict keyed by the table's ID."""

    def read_column(table: str, column: str) -> dict:
        arrow_table = pq.read_table(f"{corpus}/{table}.parquet")
        return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))

    return read_column


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts so that every join uses the code path for large tables."""
    conf_keys = (BROADCAST_LIMIT_CONF, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)
