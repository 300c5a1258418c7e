"""Queries that backtest three models of daily spending and forecast with the best one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import features, forecasting, sheets
from ledgerloom.queries.inputs import analysis
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import DIAGNOSTIC_ROWS

_FOLD_KEYS = ("ledger_id", "fold")


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split each ledger's daily series into sliding folds of 90 training days and 30 test days."""
    return analysis(spark, folder).folds.select(
        *_FOLD_KEYS, "day", "pos", "fold_role", "amount"
    )


def naive_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the EWMA and median forecasts for each fold, with their test MAE."""
    return (
        analysis(spark, folder)
        .predictions.groupBy(*_FOLD_KEYS)
        .agg(
            F.min("day").alias("test_start"),
            F.max("ewma").alias("ewma_forecast"),
            F.max("median").alias("median_forecast"),
            forecasting.mean_absolute_error("ewma").alias("ewma_mae"),
            forecasting.mean_absolute_error("median").alias("median_mae"),
        )
    )


def fold_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and scale of each feature over each fold's training days."""
    terms = forecasting.explode_model_terms(analysis(spark, folder).models)
    return terms.select(*_FOLD_KEYS, "feature", "mean", "scale", "is_constant")


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fold's ridge coefficients and intercept, fitted on standardized features."""
    terms = forecasting.explode_model_terms(analysis(spark, folder).models)
    return terms.select(*_FOLD_KEYS, "feature", "feature_no", "coef", "intercept")


def ridge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ridge prediction and absolute error for each test day of each fold."""
    return analysis(spark, folder).predictions.select(
        "ledger_id",
        "day",
        "fold",
        "amount",
        F.col("ridge").alias("forecast"),
        forecasting.absolute_error("ridge").alias("abs_error"),
    )


def backtest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three models' errors and the best model, omitted if a series has no full fold."""
    plan = analysis(spark, folder, keep=["day_totals"])
    ledgers_with_series = plan.day_totals.select("ledger_id").distinct()
    scores = ledgers_with_series.join(plan.scores, "ledger_id", "left").fillna(
        {"fold_count": 0}
    )
    return forecasting.compare_models(scores, "fold_count")


def weekday_bucket_review(spark: SparkSession, folder: str) -> DataFrame:
    """Check per ledger whether seven day-of-week features outperform the weekend split."""
    plan = analysis(spark, folder, keep=["day_totals"])
    weekend_ratios = sheets.weekend_coefficient_ratios(
        DIAGNOSTIC_ROWS.read(spark, folder)
    )
    alerts = weekend_ratios.select("ledger_id", F.col("is_low").alias("weekend_alert"))
    return (
        plan.day_totals.select("ledger_id")
        .distinct()
        .join(alerts, "ledger_id", "left")
        .join(forecasting.evaluate_weekday_encoding(plan.folds), "ledger_id", "left")
        .fillna({"weekend_alert": False, "fold_count": 0, "prefer_buckets": False})
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's feature importance, based on its latest ridge model's coefficients."""
    latest_fold = forecasting.last_fold(analysis(spark, folder).folds)
    return forecasting.feature_importance(forecasting.fit_folds(latest_fold))


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next day of each series with all three models refitted on the last 90 days."""
    series = features.append_next_day(analysis(spark, folder).daily)
    features_df = materialize(features.model_rows(features.with_features(series)))

    def fit_and_predict(folds: DataFrame) -> DataFrame:
        return forecasting.predict_test_days(forecasting.fit_folds(folds))

    backtest_predictions = fit_and_predict(
        forecasting.walk_forward_folds(features_df.filter(F.col("amount").isNotNull()))
    )
    next_day_predictions = fit_and_predict(forecasting.build_final_fold(features_df))
    return forecasting.select_best_forecasts(
        next_day_predictions, forecasting.backtest(backtest_predictions)
    )
