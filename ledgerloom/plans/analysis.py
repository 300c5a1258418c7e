"""Dependency graph of the analyses, from transactions to fitted models.

transactions - expenses - thresholds - split -+- events ------ tails
                                              +- day totals -+- features - models
                                              |              +- components
                                              +- histories - matrix -+- links
                                                                     +- partitions - centres
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import (
    categories,
    correlations,
    events,
    features,
    forecasting,
    patterns,
    spending,
    trend,
)
from ledgerloom.operators.skew import (
    fits_broadcast,
    repartition_by_block,
    repartition_by_size,
    with_block,
)
from ledgerloom.plans.stages import Stages, stage
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.scratch import materialize, temporary_table

# Estimated size of one broadcast row: a ledger ID and its threshold.
_THRESHOLD_ROW_BYTES = 24


class Analysis(Stages):
    """All analyses of a typed transactions table, each exposed as a property.

    Each of the three branches scans the transactions once, reading only the columns it needs.
    """

    def __init__(
        self,
        transactions: DataFrame,
        settings: Settings = DEFAULTS,
        keep: Collection[str] = (),
    ) -> None:
        super().__init__(keep)
        self.transactions = transactions
        self.settings = settings

    @stage
    def ledgers(self) -> DataFrame:
        """The distinct `ledger_id` values across transactions of all types."""
        return self.transactions.select("ledger_id").distinct()

    @stage
    def expenses(self) -> DataFrame:
        """The discretionary expenses."""
        return spending.discretionary_expenses(self.transactions, self.settings)

    @stage
    def thresholds(self) -> DataFrame:
        """Each ledger's threshold between habitual expenses and large events."""
        return spending.event_thresholds(self.expenses, self.settings)

    def split(self, *columns: str) -> DataFrame:
        """Return `amount` and the given columns of the expenses, with an `is_large` flag."""
        blocked_df = repartition_by_block(self.expenses, "amount", *columns)
        thresholds = spending.event_thresholds(blocked_df, self.settings)
        return spending.flag_large_events(blocked_df, thresholds)

    def habitual(self, *columns: str) -> DataFrame:
        """Return `amount` and the given columns of the expenses, excluding large events."""
        return self.split(*columns).filter(~F.col("is_large"))

    @stage
    def large_events(self) -> DataFrame:
        """The amounts of the large expenses."""
        return self.split().filter(F.col("is_large"))

    @stage
    def event_rates(self) -> DataFrame:
        """Each ledger's monthly rate of large events."""
        return events.event_rates(self.expenses, self.thresholds)

    @stage
    def tails(self) -> DataFrame:
        """The tail distribution fitted to each ledger's large events."""
        return events.fit_tails(self.large_events)

    @stage
    def event_sizes(self) -> DataFrame:
        """The expected size of each ledger's next large event."""
        return events.expected_event_sizes(self.thresholds, self.tails)

    @stage
    def day_totals(self) -> DataFrame:
        """Daily totals of habitual spending, omitting days without expenses."""
        return spending.day_totals(self.habitual("day"))

    @stage
    def daily(self) -> DataFrame:
        """The gap-free daily series of habitual spending."""
        return spending.daily_spend(self.day_totals)

    @stage
    def features(self) -> DataFrame:
        """The daily series with its predictors, baselines and low-spend flags."""
        return features.with_features(self.daily, self.settings)

    @stage
    def model_rows(self) -> DataFrame:
        """The days eligible for model training or testing."""
        return features.model_rows(self.features, self.settings)

    @stage
    def folds(self) -> DataFrame:
        """The model rows, replicated into their walk-forward folds."""
        return forecasting.walk_forward_folds(self.model_rows, self.settings)

    @stage
    def models(self) -> DataFrame:
        """The three forecasters fitted on each fold."""
        return forecasting.fit_folds(self.folds, self.settings)

    @stage
    def predictions(self) -> DataFrame:
        """Each forecaster's prediction for every test day."""
        return forecasting.predict_test_days(self.models)

    @stage
    def scores(self) -> DataFrame:
        """Each ledger's backtest errors and best forecaster."""
        return forecasting.backtest(self.predictions, self.settings)

    @stage
    def importance(self) -> DataFrame:
        """The ranked coefficients of each ledger's latest ridge model."""
        return forecasting.feature_importance(forecasting.last_fold(self.models))

    @stage
    def components(self) -> DataFrame:
        """The trend, seasonal and remainder components of each day."""
        return trend.decompose(self.daily)

    @stage
    def cells(self) -> DataFrame:
        """Habitual spending per category and day."""
        return categories.aggregate_category_days(self.habitual("day", "category"))

    @stage
    def histories(self) -> DataFrame:
        """Daily category totals, collected into one row per category."""
        return categories.build_category_histories(self.cells, self.settings)

    @stage
    def matrix(self) -> DataFrame:
        """The sparse matrix of days by frequent categories."""
        return categories.build_category_matrix(self.histories)

    @stage
    def heatmap(self) -> DataFrame:
        """The same-day correlation matrix, computed over all days of the series."""
        matrix = categories.build_category_matrix(
            self.histories, all_habitual_days=True
        )
        return correlations.correlation_matrix(matrix)

    @stage
    def top_same_day_links(self) -> DataFrame:
        """The strongest same-day correlations between categories."""
        return correlations.top_same_day_links(self.matrix, self.settings)

    @stage
    def top_lagged_links(self) -> DataFrame:
        """The strongest lagged correlations between categories."""
        return correlations.top_lagged_links(self.matrix, self.settings)

    @stage
    def partitions(self) -> DataFrame:
        """The clustering of days for each cluster count, with the best one flagged."""
        return patterns.flag_best_clustering(
            patterns.cluster_days(self.matrix, self.settings)
        )

    @stage
    def best_partitions(self) -> DataFrame:
        """Each ledger's clustering with the highest silhouette score."""
        return self.partitions.filter(F.col("is_best")).drop("distances")

    @stage
    def centres(self) -> DataFrame:
        """The cluster centroids: mean spending per day pattern and category."""
        return patterns.compute_centroids(self.matrix, self.best_partitions)


def _habitual_sums(flagged_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    habitual_expenses = flagged_df.filter(~F.col("is_large")).select(
        "ledger_id", "category", F.to_date("ts").alias("day"), "amount"
    )
    sizes = thresholds.select("ledger_id", F.col("expense_count").alias("count"))
    partitioned_df = repartition_by_size(
        habitual_expenses, "category", "day", sizes=sizes
    )
    return categories.aggregate_category_days(partitioned_df, "part").drop("part")


def _event_counts(flagged_df: DataFrame) -> DataFrame:
    return (
        flagged_df.filter(F.col("is_large"))
        .groupBy(
            "ledger_id",
            F.col("amount").alias("event_amount"),
            "threshold",
            "max_amount",
        )
        .agg(F.count("*").alias("txn_count"))
    )


class SharedAnalysis(Analysis):
    """Analyses for jobs that run several branches, all sharing one pre-aggregated `digest`."""

    @stage
    def digest(self) -> DataFrame:
        """The expense aggregates needed by all branches, built by reading and parsing input once.

        Contains habitual totals per category and day, large-event counts per amount, and the
        thresholds (rows with a null `is_large`). More expenses on the same days add no rows.
        """
        with temporary_table(
            with_block(self.expenses, "amount", "ts", "category")
        ) as expenses:
            time_ranges = expenses.groupBy("ledger_id").agg(
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
            )
            thresholds = spending.event_thresholds(expenses, self.settings)
            thresholds = materialize(thresholds.join(time_ranges, "ledger_id"))
            can_broadcast = fits_broadcast(thresholds, _THRESHOLD_ROW_BYTES)
            flagged_df = spending.flag_large_events(
                expenses, thresholds, broadcast=can_broadcast
            )
            aggregates = _habitual_sums(flagged_df, thresholds), _event_counts(
                flagged_df
            )
            category_days, event_counts = run_concurrently(
                expenses.sparkSession, [partial(materialize, df) for df in aggregates]
            )
        return (
            category_days.withColumn("is_large", F.lit(False))
            .unionByName(
                event_counts.withColumn("is_large", F.lit(True)),
                allowMissingColumns=True,
            )
            .unionByName(thresholds, allowMissingColumns=True)
        )

    @stage
    def thresholds(self) -> DataFrame:
        """Each ledger's threshold between habitual expenses and large events."""
        return self.digest.filter(F.col("is_large").isNull()).select(
            "ledger_id",
            "expense_count",
            "threshold",
            "habitual_limit",
            "event_count",
            "max_amount",
        )

    @stage
    def large_events(self) -> DataFrame:
        """The distinct amounts of the large expenses, each with its count `n`."""
        amount = F.col("event_amount").alias("amount")
        n = F.col("txn_count").alias("n")
        event_counts = self.digest.filter(F.col("is_large"))
        return event_counts.select("ledger_id", amount, n, "threshold", "max_amount")

    @stage
    def event_rates(self) -> DataFrame:
        """Each ledger's monthly rate of large events."""
        boundary_ts = F.explode(F.array("first_ts", "last_ts")).alias("ts")
        timestamps = self.digest.filter(F.col("is_large").isNull()).select(
            "ledger_id", boundary_ts
        )
        return events.event_rates(timestamps, self.thresholds)

    @stage
    def cells(self) -> DataFrame:
        """Habitual spending per category and day."""
        return self.digest.filter(~F.col("is_large")).select(
            "ledger_id", "category", "day", "amount", "txn_count", "dated_count"
        )

    @stage
    def day_totals(self) -> DataFrame:
        """Daily totals of habitual spending, omitting days without expenses."""
        return spending.day_totals(self.cells, "dated_count")

    @stage
    def features(self) -> DataFrame:
        """The daily series with only predictors and low-spend flags, so it is cheap to persist."""
        series_cols = ("ledger_id", "day", "day_idx", "amount", "is_low_raw", "is_low")
        features_df = features.with_features(self.daily, self.settings)
        return features_df.select(
            *dict.fromkeys((*series_cols, *forecasting.PREDICTORS))
        )
