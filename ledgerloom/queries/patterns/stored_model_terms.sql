-- One row per day, stored cluster and category of the model, with the day's spending x.
WITH sums AS (
    SELECT ledger_id, day, category, sum(amount)::DOUBLE AS x
    FROM spend_split
    WHERE NOT is_large
    GROUP BY ALL
)
SELECT usable_centres.*, day, coalesce(x, 0) AS x
FROM daily_spend
JOIN usable_centres USING (ledger_id)
LEFT JOIN sums USING (ledger_id, day, category)
