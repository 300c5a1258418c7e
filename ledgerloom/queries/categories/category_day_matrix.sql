WITH sums AS (
    SELECT ledger_id, day, category, sum(amount) AS amount
    FROM spend_split
    JOIN frequent_categories USING (ledger_id, category)
    WHERE is_frequent AND NOT is_large AND day IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT ledger_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sums
    GROUP BY ledger_id
), numbered AS (
    SELECT ledger_id, category,
           row_number() OVER (PARTITION BY ledger_id ORDER BY category)::INT AS category_no
    FROM sums
    GROUP BY ledger_id, category
)
SELECT ledger_id, day, category, category_no, coalesce(amount, 0)::DECIMAL(28, 2) AS amount
FROM days
JOIN numbered USING (ledger_id)
LEFT JOIN sums USING (ledger_id, day, category)
