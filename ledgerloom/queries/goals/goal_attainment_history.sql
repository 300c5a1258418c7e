WITH goals AS (
    SELECT ledger_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           'balance_min' AS goal_type, '' AS category,
           round_even(greatest(balance, 0) * 0.009, 0) * 100 AS target
    FROM monthly_close_backfill
    UNION ALL
    SELECT ledger_id, (month_start + INTERVAL 1 MONTH)::DATE, 'category_reduce', category,
           round_even(amount * 0.09, 0) * 10
    FROM monthly_totals_merge
    JOIN goal_categories USING (category)
    WHERE txn_type = '支出' AND amount >= 1000
)
SELECT ledger_id, month_start AS goal_month, goal_type, category,
       target::DECIMAL(28, 2) AS target_value,
       if(goal_type = 'balance_min', balance, coalesce(amount, 0)) AS actual_value,
       if(goal_type = 'balance_min', actual_value >= target_value, actual_value <= target_value)
           AS is_met
FROM goals
JOIN monthly_close_backfill USING (ledger_id, month_start)
LEFT JOIN (SELECT * FROM monthly_totals_merge WHERE txn_type = '支出')
    USING (ledger_id, month_start, category)
