SELECT ledger_id, day, fold, amount,
       greatest(intercept + sum(coef * (value - mean) / scale), 0) AS forecast
FROM fold_features
JOIN ridge_models USING (ledger_id, fold, feature_no)
WHERE pos >= 90
GROUP BY ledger_id, day, fold, amount, intercept
