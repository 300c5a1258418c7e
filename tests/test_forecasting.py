"""Tests for walk-forward folds, the three forecasting models and model selection."""

import numpy as np
import pytest

from ledgerloom import Settings
from ledgerloom.operators import features, forecasting
from ledgerloom.vocabulary import FEATURES, FORECASTERS
from tests.builders import make_daily_series, values
from tests.sample import CONSTANT


def model_rows(spark, *series):
    return features.model_rows(
        features.with_features(make_daily_series(spark, *series))
    )


def test_incomplete_folds_are_dropped(spark):
    features_df = model_rows(spark, *([1] * days for days in (123, 124, 153, 154)))
    sizes = (
        forecasting.walk_forward_folds(features_df).groupBy("ledger_id", "fold").count()
    )
    assert values(sizes, *sizes.columns) == [
        (1, 0, 120),
        (2, 0, 120),
        (3, 0, 120),
        (3, 1, 120),
    ]


def test_constant_forecasts_on_small_fold(spark):
    settings = Settings(train_days=3, test_days=1)
    features_df = model_rows(spark, [9] * 4 + [100, 200, 300, 0])
    folds = forecasting.walk_forward_folds(features_df, settings)
    model = forecasting.fit_folds(folds, settings).first()
    assert (model.ewma, model.median, model.intercept) == (168.75, 200, 200)


def test_ridge_equals_least_squares_on_augmented_data(spark):
    amounts = (
        np.random.default_rng(5).integers(0, 300, 124) + np.arange(124) % 7 // 5 * 400
    )
    features_df = model_rows(spark, amounts)
    models = forecasting.fit_folds(forecasting.walk_forward_folds(features_df))

    pdf = features_df.orderBy("idx").toPandas()
    inputs = pdf[list(FEATURES.values())].to_numpy(float)
    target = pdf.amount.to_numpy(float)
    z = (inputs - inputs[:90].mean(axis=0)) / inputs[:90].std(axis=0)
    centred = np.concatenate([target[:90] - target[:90].mean(), np.zeros(9)])
    coefs = np.linalg.lstsq(np.vstack([z[:90], np.eye(9)]), centred, rcond=None)[0]

    assert models.first().coefs == pytest.approx(coefs)
    predicted = forecasting.predict_test_days(models).orderBy("day").toPandas().ridge
    assert list(predicted) == pytest.approx(
        np.maximum(target[:90].mean() + z[90:] @ coefs, 0)
    )
    top_feature = forecasting.feature_importance(models).where("abs_rank = 1").first()
    assert top_feature.feature == "IsWeekend"


def test_model_selection_uses_rounded_errors_and_prefers_simpler_model_on_ties(spark):
    predictions = spark.createDataFrame(
        [
            (1, 0.0, 10.04, 11.0, 9.96),
            (2, 0.0, 10.1, 10.05 + 1e-13, 10.0),
            (3, 0.0, 9.0, 9.0, 8.9),
        ],
        "ledger_id bigint, amount double, ewma double, median double, ridge double",
    )
    best_models = values(forecasting.backtest(predictions), "ledger_id", "best_model")
    assert best_models == list(enumerate(FORECASTERS.values(), start=1))


def test_constant_series_has_zero_coefficients(result):
    coefficients = (
        result("ridge_coefficients").to_pandas().query(f"ledger_id == {CONSTANT}")
    )
    assert coefficients.coef.abs().max() < 1e-9
    assert list(coefficients.query("feature == 'Rolling_Mean_7'").coef) == [0]


def test_weekday_buckets_match_reference_ridge_fit(result):
    def compute_one_hot_mae(ledger_pdf):
        other_features = ledger_pdf[list(FEATURES.values())].drop(
            columns=["day_of_week", "is_weekend"]
        )
        inputs = np.column_stack(
            [np.eye(7)[ledger_pdf.day_of_week], other_features.astype(float)]
        )
        amounts = ledger_pdf.amount.to_numpy(float)
        errors = []
        for start in range(0, len(ledger_pdf) - 119, 30):
            train = slice(start, start + 90)
            test = slice(start + 90, start + 120)
            scale = np.where(
                np.ptp(inputs[train], axis=0), inputs[train].std(axis=0), 1
            )
            z = (inputs - inputs[train].mean(axis=0)) / scale
            intercept = amounts[train].mean()
            gram = z[train].T @ z[train] + np.eye(14)
            coefs = np.linalg.solve(gram, z[train].T @ (amounts[train] - intercept))
            errors += list(
                abs(np.maximum(z[test] @ coefs + intercept, 0) - amounts[test])
            )
        return np.mean(errors)

    pdf = result("feature_table").to_pandas().sort_values("idx")
    ridge_scores = {
        s["ledger_id"]: s
        for s in result("backtest_scores").to_pylist()
        if s["model_no"] == 3
    }
    alerted_ids = set(
        result("weekend_lead_alert").to_pandas().query("is_low").ledger_id
    )
    review = result("weekday_bucket_review").to_pylist()
    assert len(review) == len(ridge_scores) and {
        row["prefer_buckets"] for row in review
    } == {True, False}
    for (
        ledger_id,
        has_alert,
        fold_count,
        current_mae,
        bucketed_mae,
        is_preferred,
    ) in map(dict.values, review):
        expected = (
            compute_one_hot_mae(pdf[pdf.ledger_id == ledger_id]) if fold_count else None
        )
        assert (has_alert, fold_count) == (
            ledger_id in alerted_ids,
            ridge_scores[ledger_id]["fold_count"],
        )
        assert (current_mae, bucketed_mae) == pytest.approx(
            (ridge_scores[ledger_id]["mae"], expected), abs=1e-6
        )
        assert is_preferred == (
            fold_count > 0 and round(bucketed_mae, 1) < round(current_mae, 1)
        )
