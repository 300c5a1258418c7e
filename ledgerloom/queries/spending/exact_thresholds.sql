WITH sorted AS (
    SELECT ledger_id, count(*) AS expense_count, list(amount ORDER BY amount) AS amounts,
           95 * (expense_count - 1) // 100 + 1 AS low, 95 * (expense_count - 1) % 100 AS rest
    FROM discretionary_expenses
    GROUP BY ledger_id
)
SELECT ledger_id, expense_count,
       amounts[low] + (amounts[low + sign(rest)]::DECIMAL(24, 2) - amounts[low]) * rest::INT * 0.01
           AS threshold
FROM sorted
