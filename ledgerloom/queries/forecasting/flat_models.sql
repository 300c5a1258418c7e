SELECT ledger_id, fold,
       list_reduce(list(amount::DOUBLE ORDER BY pos), lambda mean, x: 0.25 * x + 0.75 * mean)
           AS ewma_forecast,
       median((amount * 100)::DOUBLE) / 100 AS median_forecast
FROM fold_days
WHERE pos < 90
GROUP BY ledger_id, fold
