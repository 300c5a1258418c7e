WITH totals AS (
    SELECT ledger_id, day, sum(amount) AS amount, count(*) AS txn_count
    FROM spend_split
    WHERE NOT is_large AND day IS NOT NULL
    GROUP BY ALL
), offsets AS (
    SELECT ledger_id, min(day) AS first_day, unnest(range(max(day) - min(day) + 1))::INT AS day_idx
    FROM totals
    GROUP BY ledger_id
)
SELECT ledger_id, day, day_idx, coalesce(amount, 0)::DECIMAL(28, 2) AS amount,
       coalesce(txn_count, 0) AS txn_count
FROM (SELECT *, first_day + day_idx AS day FROM offsets)
LEFT JOIN totals USING (ledger_id, day)
