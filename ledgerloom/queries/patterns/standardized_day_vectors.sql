WITH scalers AS (
    SELECT ledger_id, category, sum(amount * 100) / count(*) / 100 AS mean,
           if(min(amount) = max(amount), 1, stddev_pop(amount)) AS scale
    FROM category_day_matrix
    GROUP BY ledger_id, category
)
SELECT ledger_id, day, category, mean, scale, (amount - mean) / scale AS z
FROM category_day_matrix
JOIN scalers USING (ledger_id, category)
