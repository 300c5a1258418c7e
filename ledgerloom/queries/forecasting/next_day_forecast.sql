SELECT ledger_id, day AS forecast_day, model_name, ewma_forecast AS next_ewma,
       median_forecast AS next_median, ridge.forecast AS next_ridge,
       [next_ewma, next_median, next_ridge][model_no] AS forecast
FROM ridge_predictions AS ridge
JOIN flat_models USING (ledger_id, fold)
JOIN backtest_scores USING (ledger_id)
WHERE fold = -1 AND is_winner
