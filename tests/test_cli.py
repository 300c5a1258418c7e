"""Tests for the command-line interface and the settings file."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom import cli
from ledgerloom.queries.catalog import catalog
from ledgerloom.settings import Settings, load_settings
from ledgerloom.vocabulary import THRESHOLD_PARAM
from tests.compare import assert_same_rows


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert dict(lines).keys() == catalog().keys()


def test_query_uses_as_of_date_and_writes_output(spark, sample, tmp_path):
    output = str(tmp_path / "may")
    arguments = ["--source", sample, "--output", output, "--as-of", "2025-06-10"]
    assert cli.main(["query", "monthly_balance", *arguments]) == 0
    assert set(map(str, pq.read_table(output)["period_end"].to_pylist())) == {
        "2025-05-31"
    }


def test_job_applies_settings_file(spark, sample, tmp_path):
    (tmp_path / "rules.toml").write_text("goals_displayed = 1\ngoal_categories = []\n")
    arguments = [
        "--source",
        sample,
        "--output",
        str(tmp_path),
        "--as-of",
        "2025-07-03 06:00",
    ]
    assert (
        cli.main(
            ["renew-goals", *arguments, "--settings", str(tmp_path / "rules.toml")]
        )
        == 0
    )
    goals = (
        pq.read_table(tmp_path / "goal_rows").to_pandas().dropna(subset="is_displayed")
    )
    assert set(goals.groupby("ledger_id").is_displayed.sum()) == {1}
    assert "category_reduce" not in set(goals.goal_type)


def test_stream_processes_available_data_and_stops(spark, sample, result, tmp_path):
    arguments = ["--source", sample, "--output", str(tmp_path)]
    assert cli.main(["stream", "large-event-alerts", *arguments]) == 0
    alerts = pq.read_table(tmp_path / "large_event_alerts" / "table")
    assert_same_rows(
        alerts.drop_columns("batch_no"), result("stream_large_event_alerts")
    )


def test_missing_table_is_reported_on_stderr(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["audit", "--source", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        == 1
    )
    assert "table ledger_rows is missing" in capsys.readouterr().err


def test_settings_load_monetary_factors_as_exact_decimals(tmp_path):
    (tmp_path / "rules.toml").write_text(
        "smoothing = 0.1\nlink_lags = [7]\nridge_penalty = 2\n"
    )
    expected = Settings(smoothing=Decimal("0.1"), link_lags=(7,), ridge_penalty=2.0)
    assert load_settings(str(tmp_path / "rules.toml")) == expected


@pytest.mark.parametrize(
    "line",
    [
        "pay_day = 5",
        "payday = 32",
        "payday = 5.5",
        "event_quantile = 95",
        'goal_categories = "x"',
    ],
)
def test_invalid_settings_are_rejected(tmp_path, line):
    (tmp_path / "rules.toml").write_text(line)
    with pytest.raises(ValueError, match=line.split()[0]):
        load_settings(str(tmp_path / "rules.toml"))
