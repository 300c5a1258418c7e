"""Edge-case tests for monthly rankings, advice and goals."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerloom import Settings
from ledgerloom.functions import dates
from ledgerloom.operators import goals, monthly
from ledgerloom.sources import tables
from ledgerloom.vocabulary import COMMITTED_CATEGORIES, GOAL_CATEGORIES, METRICS
from tests.builders import expenses, money, sheet, values
from tests.compare import select
from tests.sample import SHEETS_ONLY


def test_closed_month_handles_year_boundary_and_leap_day(spark):
    assert dates.closed_month(datetime(2025, 1, 1)) == date(2024, 12, 1)
    included = ["2024-02-01", " 2024/2/29 23:59:59", "2024-2/9", "2024/02-09"]
    excluded = [
        "2024-01-31 23:59",
        "2024-03-01",
        "2024-02-30",
        "2023-02-01",
        "in 2024-02",
        None,
    ]
    raw_df = sheet(
        spark, tables.LEDGER_ROWS, [(1, *row) for row in enumerate(included + excluded)]
    )
    february_df = monthly.month_transactions(
        raw_df, dates.closed_month(date(2024, 3, 31))
    )
    assert values(february_df, "row_no") == [
        (row_no,) for row_no in range(len(included))
    ]


def test_advice_for_largest_category(spark):
    spending = [
        {COMMITTED_CATEGORIES[0]: 60, "b": 40},
        {"a": "40.01", "b": 30, "c": "29.99"},
        {"a": "0.28", "b": "0.28", "c": "0.14"},
        {"a": 50, "b": -80},
    ]
    rows = [
        (n, 0, *entry)
        for n, categories in enumerate(spending)
        for entry in categories.items()
    ]
    summaries_df = monthly.summarize_months(
        monthly.monthly_totals(expenses(spark, rows))
    )
    advice_df = monthly.advice(summaries_df, spark.range(5).toDF("ledger_id"))
    assert [
        code for *_, code in values(advice_df, "seq", "ledger_id", "advice_code")
    ] == [
        *("deficit", "deficit", "deficit", "surplus", "surplus"),
        *("fixed", "concentrated", "diversified", "diversified"),
    ]


def test_advice_message_includes_amount_and_category(result):
    for row in result("monthly_advice").to_pylist():
        assert f"${row['amount']}" in row["message"]
        assert (row["category"] or "") in row["message"]


def test_targets_round_half_to_even(spark):
    balances_df = spark.createDataFrame(
        list(enumerate(map(money, [12340, 2500, 500, 60, 0, -1]))),
        "ledger_id bigint, balance decimal(28,2)",
    )
    expense_rows = [
        (n, 0, GOAL_CATEGORIES[0], amount)
        for n, amount in enumerate([999, 1000, 1050, 1150])
    ]
    rates = [
        (n, 1, METRICS["monthly_rate"], x)
        for n, x in enumerate(["0.5", "2.5", "3.5", "?"])
    ]

    def get_targets(df):
        return [target for _, target in values(df, "ledger_id", "target_value")]

    assert get_targets(goals.balance_goals(balances_df)) == [
        11100,
        2200,
        400,
        100,
        0,
        0,
    ]
    assert get_targets(goals.category_goals(expenses(spark, expense_rows))) == [
        900,
        940,
        1040,
    ]
    assert get_targets(
        goals.event_count_goals(sheet(spark, tables.METRIC_ROWS, rates))
    ) == [0, 2, 4]


def test_displays_up_to_three_goals_and_retains_inactive_ledger_goals(result, sample):
    goals_pdf = result("monthly_goals").to_pandas()
    inactive_goals = select(
        sample, "SELECT * FROM goal_rows ANTI JOIN all_ledgers USING (ledger_id)"
    )
    assert SHEETS_ONLY in inactive_goals["ledger_id"].to_pylist()
    retained_pdf = goals_pdf[goals_pdf.is_displayed.isna()]
    assert sorted(retained_pdf.ledger_id) == sorted(
        inactive_goals["ledger_id"].to_pylist()
    )

    sampled_pdf = result("goal_display_sample").to_pandas()
    assert len(sampled_pdf) == select(sample, "SELECT * FROM goal_rows").num_rows
    assert (
        sampled_pdf.goal_count
        == sampled_pdf.groupby("ledger_id").goal_no.transform("size")
    ).all()
    for pdf in (goals_pdf.dropna(subset="is_displayed"), sampled_pdf):
        display_flags = pdf.groupby("ledger_id").is_displayed
        assert (display_flags.sum() == display_flags.size().clip(upper=3)).all()


def test_goal_sampling_is_uniform_and_deterministic_per_seed_and_month(spark):
    num_ledgers = 4000
    goals_df = spark.range(num_ledgers * 5).selectExpr(
        "id div 5 AS ledger_id", "id % 5 + 1 AS goal_no"
    )
    goals_df = goals_df.withColumn("goal_month", F.lit(date(2025, 7, 1)))

    def sample_goals(df, seed):
        displayed_df = goals.sample_displayed_goals(df, Settings(seed=seed)).where(
            "is_displayed"
        )
        samples_df = displayed_df.groupBy("ledger_id").agg(
            F.sort_array(F.collect_list("goal_no"))
        )
        return {
            ledger_id: tuple(goal_nos) for ledger_id, goal_nos in samples_df.collect()
        }

    baseline = sample_goals(goals_df, 42)
    frequencies = Counter(baseline.values())
    assert len(frequencies) == 10
    assert all(
        abs(count - num_ledgers / 10) < 5 * (num_ledgers * 0.09) ** 0.5
        for count in frequencies.values()
    )
    assert (
        sample_goals(goals_df.where("ledger_id < 50").repartition(3), 42).items()
        <= baseline.items()
    )
    assert sample_goals(goals_df, 43) != baseline
    august = sample_goals(
        goals_df.withColumn("goal_month", F.lit(date(2025, 8, 1))), 42
    )
    assert (
        abs(len(august.items() & baseline.items()) - num_ledgers / 10)
        < 5 * (num_ledgers * 0.09) ** 0.5
    )
