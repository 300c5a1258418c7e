"""Walk-forward backtesting and next-day forecasting for three models of daily spending.

The exponentially weighted moving average (EWMA) and the median predict a constant for the whole
test period, while the ridge model predicts each day from the preceding days' actuals. The
comparison therefore favours ridge; it tests whether daily features beat a flat monthly budget.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import cents, rounded_sort_key, round_half_even
from ledgerloom.kernels.arrays import flatten, unflatten
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.vocabulary import FEATURES, FORECASTERS

TRAIN, TEST = "train", "test"
PREDICTORS = tuple(FEATURES.values())

# Coefficients that are equal to this many decimal places are treated as ties when ranking.
COEFFICIENT_DECIMALS = 6


def fold_count(model_row_count: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the number of complete folds for a ledger with `model_row_count` model rows."""
    folds = F.floor((model_row_count - settings.train_days) / settings.test_days)
    return F.greatest(folds, F.lit(0))


def _with_fold_roles(rows: DataFrame, pos: Column, settings: Settings) -> DataFrame:
    role = F.when(pos < settings.train_days, TRAIN).otherwise(TEST)
    return rows.withColumns({"pos": pos, "fold_role": role})


def walk_forward_folds(
    model_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each row into the complete folds containing it, adding `fold`, `pos` and `fold_role`.

    Folds advance by one test period. Fold membership is derived from `idx`, so no join is needed.
    """
    step, idx = settings.test_days, F.col("idx")
    row_count = F.count("*").over(Window.partitionBy("ledger_id"))
    # A row's first fold index equals the number of folds completed by the preceding rows.
    first_fold = fold_count(idx, settings).cast("int")
    last_fold_idx = F.least(
        F.floor(idx / step), fold_count(row_count, settings) - 1
    ).cast("int")
    fold_rows = (
        model_rows.withColumns({"first_fold": first_fold, "last_fold": last_fold_idx})
        .filter(F.col("first_fold") <= F.col("last_fold"))
        .withColumn("fold", F.explode(F.sequence("first_fold", "last_fold")))
        .drop("first_fold", "last_fold")
    )
    return _with_fold_roles(fold_rows, idx - F.col("fold") * step, settings)


def build_final_fold(model_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one fold per ledger that tests on the last row and trains on the rows just before."""
    pos = F.col("idx") - F.col("last_idx") + settings.train_days
    rows = (
        model_rows.withColumn(
            "last_idx", F.max("idx").over(Window.partitionBy("ledger_id"))
        )
        .filter((F.col("last_idx") >= settings.train_days) & (pos >= 0))
        .withColumn("fold", F.lit(0))
    )
    return _with_fold_roles(rows, pos, settings).drop("last_idx")


def _training_only(value: Column) -> Column:
    return F.when(F.col("is_training"), value)


def _ewma_weight(settings: Settings) -> Column:
    """Return a training day's weight in the final EWMA, initialized to the first day's amount."""
    alpha = 2 / (settings.ewma_span + 1)
    decay = F.pow(F.lit(1 - alpha), settings.train_days - 1 - F.col("pos"))
    return decay * F.when(F.col("pos") == 0, 1.0).otherwise(alpha)


def _compute_scaler_stats(
    inputs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, scale and constant-feature mask per fold and feature.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    first_row = inputs[:, :1]
    is_constant = (inputs == first_row).all(axis=1, keepdims=True)
    mean = np.where(is_constant, first_row, inputs.mean(axis=1, keepdims=True))
    return (
        mean,
        np.where(is_constant, 1.0, inputs.std(axis=1, keepdims=True)),
        is_constant,
    )


def _fit_scalers(settings: Settings, n_features: int) -> Column:
    """Compute `mean`, `scale` and `is_constant` for each feature of an aggregated fold."""
    train_days = settings.train_days

    @F.arrow_udf("array<struct<mean: double, scale: double, is_constant: boolean>>")
    def fit_scalers(training: pa.Array) -> pa.Array:
        inputs = flatten(training)[0].reshape(-1, train_days, n_features + 1)[
            :, :, :n_features
        ]
        fields = [field.ravel() for field in _compute_scaler_stats(inputs)]
        scalers = pa.StructArray.from_arrays(fields, ["mean", "scale", "is_constant"])
        return unflatten(scalers, np.full(len(inputs), n_features))

    return fit_scalers(F.flatten("training"))


def _fit_ridge(settings: Settings, n_features: int, indices: Sequence[int]) -> Column:
    """Fit an aggregated fold's ridge coefficients for the features at `indices`.

    `n_features` is the total number of features in the fold. The regularized normal equations are
    solved for a whole batch of folds at once.
    """
    train_days, penalty, indices = (
        settings.train_days,
        settings.ridge_penalty,
        list(indices),
    )

    @F.arrow_udf("array<double>")
    def solve_ridge(training: pa.Array) -> pa.Array:
        rows = flatten(training)[0].reshape(-1, train_days, n_features + 1)
        mean, scale, _ = _compute_scaler_stats(rows[:, :, :n_features])
        inputs = ((rows[:, :, :n_features] - mean) / scale).take(indices, 2)
        target = rows[:, :, n_features:]
        transposed = inputs.transpose(0, 2, 1)
        coefs = np.linalg.solve(
            transposed @ inputs + penalty * np.eye(len(indices)),
            transposed @ (target - target.mean(axis=1, keepdims=True)),
        )
        return unflatten(coefs.ravel() + 0.0, np.full(len(coefs), len(indices)))

    return solve_ridge(F.flatten("training"))


def _predict_ridge(coefs: Column, indices: Sequence[int]) -> Column:
    """Predict a test day's amount from the features at `indices`, clipped to a minimum of 0."""
    inputs = F.col("inputs")
    scalers = F.col("scalers")
    terms = [
        coefs[coef_idx]
        * (inputs[input_idx] - scalers[input_idx]["mean"])
        / scalers[input_idx]["scale"]
        for coef_idx, input_idx in enumerate(indices)
    ]
    return F.greatest(sum(terms, F.col("intercept")), F.lit(0.0))


def _aggregate_folds(
    folds: DataFrame, settings: Settings, predictors: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per ledger and fold with constant forecasts, scalers and `training`."""
    target = F.col("cents") / 100
    inputs = F.array(*[F.col(name).cast("double") for name in predictors])
    test_day = F.when(~F.col("is_training"), F.struct("day", "amount", "inputs"))
    return (
        folds.withColumns(
            {
                "is_training": F.col("fold_role") == TRAIN,
                "cents": cents(F.col("amount")),
                "inputs": inputs,
            }
        )
        .groupBy("ledger_id", "fold")
        .agg(
            F.sum(_training_only(_ewma_weight(settings) * target)).alias("ewma"),
            (F.median(_training_only(F.col("cents"))) / 100).alias("median"),
            (F.avg(_training_only(F.col("cents"))) / 100).alias("intercept"),
            F.collect_list(_training_only(F.concat("inputs", F.array(target)))).alias(
                "training"
            ),
            F.collect_list(test_day).alias("test_days"),
        )
        .withColumn("scalers", _fit_scalers(settings, len(predictors)))
    )


def fit_folds(
    folds: DataFrame,
    settings: Settings = DEFAULTS,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Fit all three forecasters on each fold's training days, returning a row per ledger and fold.

    Each row holds the constant forecasts `ewma` and `median`, the ridge model (`intercept`, plus
    `scalers` and `coefs` in feature order) and the fold's `test_days`. Columns that the caller does
    not select are pruned from the plan, including those computed by Python UDFs.
    """
    coefs = _fit_ridge(settings, len(predictors), range(len(predictors)))
    return (
        _aggregate_folds(folds, settings, predictors)
        .withColumn("coefs", coefs)
        .drop("training")
    )


def explode_model_terms(models: DataFrame) -> DataFrame:
    """Explode ridge models into one row per feature with its scaler, `coef` and the `intercept`."""
    position = F.col("position")
    scaler = F.col("scalers")[position]
    return models.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("position", "feature")
    ).select(
        "ledger_id",
        "fold",
        "feature",
        (position + 1).alias("feature_no"),
        *[scaler[name].alias(name) for name in ("mean", "scale", "is_constant")],
        F.col("coefs")[position].alias("coef"),
        "intercept",
    )


def predict_test_days(
    models: DataFrame, n_features: int = len(PREDICTORS)
) -> DataFrame:
    """Return each test day's actual `amount` and its `ewma`, `median` and `ridge` forecasts."""
    ridge = _predict_ridge(F.col("coefs"), range(n_features))
    return models.select("*", F.inline("test_days")).select(
        "ledger_id", "fold", "day", "amount", "ewma", "median", ridge.alias("ridge")
    )


def absolute_error(forecaster: str) -> Column:
    """Return the absolute difference between a forecaster's prediction and the actual amount."""
    return F.abs(F.col(forecaster) - F.col("amount").cast("double"))


def mean_absolute_error(forecaster: str) -> Column:
    """Return an aggregate expression for a forecaster's mean absolute error (MAE)."""
    return F.avg(absolute_error(forecaster))


def _count_folds(settings: Settings) -> Column:
    """Return an aggregate expression that derives `fold_count` from the number of predictions."""
    return (F.count("*") / settings.test_days).cast("bigint").alias("fold_count")


def backtest(predictions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute `fold_count`, the three MAEs and `best_model` for each ledger with at least one fold.

    MAEs are compared at the reported precision of one decimal place, and ties go to the earlier,
    simpler forecaster. All folds have the same number of test days, so the mean over folds equals
    the mean over days.
    """
    candidates = [
        F.struct(
            round_half_even(f"mae_{column}", 1).alias("error"),
            F.lit(priority).alias("number"),
            F.lit(name).alias("name"),
        )
        for priority, (column, name) in enumerate(FORECASTERS.items())
    ]
    mae_cols = [
        mean_absolute_error(column).alias(f"mae_{column}") for column in FORECASTERS
    ]
    return (
        predictions.groupBy("ledger_id")
        .agg(_count_folds(settings), *mae_cols)
        .withColumn("best_model", F.least(*candidates)["name"])
    )


def evaluate_weekday_encoding(
    folds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare ridge MAE with the current and one-hot weekday encodings for each ledger with a fold.

    The seven one-hot features replace the weekday number and the weekend flag. They are preferred
    only if their MAE is lower at the reported precision of one decimal place. Both models are
    fitted from a single aggregation.
    """
    one_hot_cols = {
        f"is_weekday_{n}": (F.col("day_of_week") == n).cast("int") for n in range(7)
    }
    other_cols = [
        name for name in PREDICTORS if name not in ("day_of_week", "is_weekend")
    ]
    input_cols = [*PREDICTORS, *one_hot_cols]
    model_indices = {
        model: [input_cols.index(name) for name in predictors]
        for model, predictors in (
            ("current", PREDICTORS),
            ("bucket", [*one_hot_cols, *other_cols]),
        )
    }
    coefs = {
        model: _fit_ridge(settings, len(input_cols), indices)
        for model, indices in model_indices.items()
    }
    forecasts = {
        model: _predict_ridge(F.col(model), indices)
        for model, indices in model_indices.items()
    }
    mae_cols = [
        mean_absolute_error(model).alias(f"{model}_mae") for model in model_indices
    ]
    is_one_hot_better = round_half_even("bucket_mae", 1) < round_half_even(
        "current_mae", 1
    )
    return (
        _aggregate_folds(folds.withColumns(one_hot_cols), settings, input_cols)
        .withColumns(coefs)
        .select("*", F.inline("test_days"))
        .withColumns(forecasts)
        .groupBy("ledger_id")
        .agg(_count_folds(settings), *mae_cols)
        .withColumn("prefer_buckets", is_one_hot_better)
    )


def compare_models(scores: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot the `mae_<forecaster>` columns and `best_model` into one row per forecaster."""
    rows = [
        F.struct(
            F.lit(model_no).alias("model_no"),
            F.lit(name).alias("model_name"),
            *passthrough_cols,
            F.col(f"mae_{column}").alias("mae"),
            F.col("best_model").eqNullSafe(name).alias("is_winner"),
        )
        for model_no, (column, name) in enumerate(FORECASTERS.items(), start=1)
    ]
    return scores.select("ledger_id", F.inline(F.array(*rows)))


def last_fold(folds: DataFrame) -> DataFrame:
    """Return the rows of each ledger's latest fold."""
    latest = F.max("fold").over(Window.partitionBy("ledger_id"))
    return (
        folds.withColumn("latest", latest)
        .filter(F.col("fold") == F.col("latest"))
        .drop("latest")
    )


def feature_importance(models: DataFrame) -> DataFrame:
    """Rank the coefficients of one model per ledger by magnitude (`abs_rank`) and signed value."""
    coef = rounded_sort_key(F.col("coef"), COEFFICIENT_DECIMALS)
    window = Window.partitionBy("ledger_id")
    return explode_model_terms(models).select(
        "ledger_id",
        "feature",
        "fold",
        "coef",
        F.row_number()
        .over(window.orderBy(F.abs(coef).desc(), "feature_no"))
        .alias("abs_rank"),
        F.row_number().over(window.orderBy(coef, "feature_no")).alias("signed_rank"),
        (coef > 0).alias("is_positive"),
    )


def select_best_forecasts(
    next_day_predictions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Select the next-day prediction of each ledger's `best_model` as its `forecast`."""
    cases = [
        F.when(F.col("best_model") == name, F.col(key))
        for key, name in FORECASTERS.items()
    ]
    return next_day_predictions.join(scores, "ledger_id").select(
        "ledger_id",
        F.col("day").alias("forecast_day"),
        F.col("best_model").alias("model_name"),
        *[F.col(column).alias(f"next_{column}") for column in FORECASTERS],
        F.coalesce(*cases).alias("forecast"),
    )
