"""Monthly close job: the previous month's summary and advice, new goals, and chart data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import vocabulary
from ledgerloom.functions import dates
from ledgerloom.operators import goals, monthly, sheets, stored_model, trend
from ledgerloom.plans.analysis import Analysis
from ledgerloom.plans.run import Run
from ledgerloom.plans.stages import Stages, stage
from ledgerloom.sources import tables
from ledgerloom.sources.scratch import job_storage

OVERVIEW = "overview"


class ClosedMonth(Stages):
    """Stages derived from the transactions of the month before the run date."""

    def __init__(self, run: Run, analysis: Analysis | None = None) -> None:
        super().__init__(keep=["totals", "new_goals"])
        self.run = run
        self.month = dates.closed_month(run.as_of)
        self.analysis = analysis or run.analysis()
        self.metric_rows = run.current(tables.METRIC_ROWS)

    @stage
    def totals(self) -> DataFrame:
        """Monthly totals per ledger, type and category; the basis of the month's other figures."""
        return monthly.monthly_totals(self.run.month_transactions(self.month))

    @stage
    def balances(self) -> DataFrame:
        """Income, expense and balance per ledger."""
        return monthly.balances(self.totals, self.analysis.ledgers, self.month)

    @stage
    def advice(self) -> DataFrame:
        """Advice on the balance and on the largest category."""
        summaries = monthly.summarize_months(self.totals)
        return monthly.advice(summaries, self.analysis.ledgers, self.run.settings)

    @stage
    def top_categories(self) -> DataFrame:
        """Data for the expense category bar chart."""
        return monthly.top_categories(self.totals, self.run.settings)

    @stage
    def new_goals(self) -> DataFrame:
        """Goals for the current month."""
        as_of = self.run.as_of
        settings = self.run.settings
        return goals.new_goals(
            self.balances, self.totals, self.metric_rows, as_of, settings
        )


class MonthlyClose(ClosedMonth):
    """Builds all output tables of the monthly close without writing them.

    Stored sheets are used regardless of age. Loading them here validates all inputs up front.
    """

    def __init__(self, run: Run, analysis: Analysis | None = None) -> None:
        super().__init__(run, analysis)
        self.param_rows = run.current(tables.PARAM_ROWS)
        self.centroid_rows = run.current(tables.CENTROID_ROWS)
        self.outlook_rows = run.given(tables.OUTLOOK_ROWS)
        self.diagnostic_rows = run.current(tables.DIAGNOSTIC_ROWS)

    @stage
    def outlook(self) -> DataFrame:
        """The one-year outlook, split into sections."""
        return sheets.outlook_sections(self.outlook_rows)

    @stage
    def overview(self) -> DataFrame:
        """One row per ledger with its balance and the key metrics of the stored calibration."""
        params = sheets.pivot_params(
            self.param_rows,
            trend_level=vocabulary.LEVEL_PARAM,
            trend_drift=vocabulary.DRIFT_PARAM,
        )
        metrics = sheets.pivot_metrics(self.metric_rows)
        weekend_ratios = sheets.weekend_coefficient_ratios(
            self.diagnostic_rows, self.run.settings
        )
        goal_counts = self.new_goals.groupBy("ledger_id").agg(
            F.count("*").alias("goal_count")
        )
        calibration_columns = (
            "trend_level",
            "trend_drift",
            "top_feature",
            "event_rate",
            "best_model",
        )
        return (
            self.balances.join(params, "ledger_id", "left")
            .join(
                metrics.withColumnRenamed("monthly_rate", "event_rate"),
                "ledger_id",
                "left",
            )
            .join(weekend_ratios, "ledger_id", "left")
            .join(goal_counts, "ledger_id")
            .select(
                *self.balances.columns,
                *[
                    F.coalesce(name, F.lit(vocabulary.NOT_AVAILABLE)).alias(name)
                    for name in calibration_columns
                ],
                F.col("ratio").alias("weekend_ratio"),
                F.coalesce("is_low", F.lit(False)).alias("weekend_alert"),
                "goal_count",
            )
        )

    @stage
    def trend_series(self) -> DataFrame:
        """Data for the trend chart, with the decomposition recomputed from the transactions."""
        return trend.trend_series(self.analysis.components)

    @stage
    def model_comparison(self) -> DataFrame:
        """Data for the forecast error chart."""
        return sheets.model_comparison(self.metric_rows)

    @stage
    def coefficient_ranking(self) -> DataFrame:
        """Data for the forecast coefficient chart."""
        return sheets.coefficient_ranking(self.diagnostic_rows)

    @stage
    def heatmap(self) -> DataFrame:
        """Data for the category correlation heatmap, computed from the transactions."""
        return self.analysis.heatmap

    @stage
    def pattern_shares(self) -> DataFrame:
        """Data for the pie chart of daily spending patterns."""
        return stored_model.pattern_shares(self.centroid_rows)


def close_month(run: Run, analysis: Analysis | None = None) -> DataFrame:
    """Close the month before the run date for every ledger and return the written overview.

    Uses the sheets in the source folder, merged with the latest calibration results; later owner
    edits take precedence. Insufficient history or a malformed sheet never fails the run, and reruns
    are idempotent. Jobs within the same `job_storage` context may share an `analysis` of the run's
    transactions.
    """
    with job_storage(run.spark):
        close = MonthlyClose(run, analysis)
        existing_goals = run.given(tables.GOAL_ROWS)
        run.write_all(
            {
                "trend_series": lambda: close.trend_series,
                "correlation_heatmap": lambda: close.heatmap,
                OVERVIEW: lambda: close.overview,
                tables.GOAL_ROWS.name: lambda: goals.replace_goals(
                    existing_goals, close.new_goals
                ),
                "monthly_advice": lambda: close.advice,
                "top_categories": lambda: close.top_categories,
                "stored_model_comparison": lambda: close.model_comparison,
                "stored_coefficient_ranking": lambda: close.coefficient_ranking,
                "stored_pattern_shares": lambda: close.pattern_shares,
                "outlook_sections": lambda: close.outlook,
            }
        )
    return run.latest(OVERVIEW)


def renew_goals(run: Run) -> DataFrame:
    """Run only the goals step of the close: write the goals table and return the written table."""
    existing_goals = run.given(tables.GOAL_ROWS)
    updated_goals = goals.replace_goals(existing_goals, ClosedMonth(run).new_goals)
    return run.write(tables.GOAL_ROWS.name, updated_goals)
