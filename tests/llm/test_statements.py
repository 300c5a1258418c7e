"""Tests that compare Spark queries with their reference SQL, where one exists, run in DuckDB."""

import duckdb
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.queries import statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["url verdicts", "benchmark contamination"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    expected = conn.sql(statement)
    result_df = query(spark, corpus)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
