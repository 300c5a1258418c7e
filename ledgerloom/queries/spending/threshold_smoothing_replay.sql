WITH RECURSIVE runs AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(synced_at)) + INTERVAL 1 MONTH,
        date_trunc('month', max(synced_at)) + INTERVAL 1 MONTH,
        INTERVAL 1 MONTH
    ))::DATE AS run_date
    FROM ledger_rows
), seen AS (
    SELECT ledger_id, run_date, count(*) AS expense_count,
           list(expenses.amount ORDER BY expenses.amount) AS amounts,
           95 * (expense_count - 1) // 100 + 1 AS low, 95 * (expense_count - 1) % 100 AS rest
    FROM discretionary_expenses AS expenses
    JOIN ledger_rows USING (ledger_id, row_no)
    JOIN runs ON synced_at < run_date
    GROUP BY ledger_id, run_date
), fresh AS (
    SELECT ledger_id, run_date, expense_count,
           row_number() OVER (PARTITION BY ledger_id ORDER BY run_date) AS run_no,
           amounts[low]
               + (amounts[low + sign(rest)]::DECIMAL(24, 2) - amounts[low]) * rest::INT * 0.01
               AS threshold
    FROM seen
), smoothed AS (
    SELECT ledger_id, run_no, round_even(threshold * 10, 0)::BIGINT AS tenths
    FROM fresh
    WHERE run_no = 1
    UNION ALL
    SELECT fresh.ledger_id, fresh.run_no, round_even(threshold * 3 + tenths * 0.7, 0)::BIGINT
    FROM smoothed
    JOIN fresh ON fresh.ledger_id = smoothed.ledger_id AND fresh.run_no = smoothed.run_no + 1
)
SELECT ledger_id, run_date, expense_count, threshold::DOUBLE AS raw_threshold,
       tenths / 10 AS smoothed_threshold
FROM fresh
JOIN smoothed USING (ledger_id, run_no)
