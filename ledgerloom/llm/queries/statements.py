"""DuckDB reference implementations of the queries expressible in SQL, used as test oracles."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent

URL_VERDICTS_SQL = (_SQL_DIR / "url_verdicts.sql").read_text(encoding="utf-8")
BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
