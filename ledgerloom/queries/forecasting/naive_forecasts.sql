SELECT ledger_id, fold, min(day) AS test_start, ewma_forecast, median_forecast,
       avg(abs(amount - ewma_forecast)) AS ewma_mae,
       avg(abs(amount - median_forecast)) AS median_mae
FROM walk_forward_folds
JOIN flat_models USING (ledger_id, fold)
WHERE fold_role = 'test'
GROUP BY ALL
