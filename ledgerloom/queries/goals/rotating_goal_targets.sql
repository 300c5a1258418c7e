-- The goals of every month, without the draw of those to display.
WITH goals AS (
    SELECT ledger_id, month_start, -1 AS place, 'balance_min' AS goal_type, '' AS category,
           round_even(greatest(balance, 0) * 0.009, 0) * 100 AS target
    FROM monthly_close_backfill
    UNION ALL
    SELECT ledger_id, month_start, 0, 'event_count_max', '', target_value
    FROM monthly_close_backfill
    JOIN event_count_goal USING (ledger_id)
    UNION ALL
    SELECT ledger_id, month_start, category_no, 'category_reduce', category,
           round_even(amount * 0.09, 0) * 10
    FROM monthly_totals_merge
    JOIN goal_categories USING (category)
    WHERE txn_type = '支出' AND amount >= 1000
)
SELECT ledger_id, (month_start + INTERVAL 1 MONTH)::DATE AS goal_month,
       row_number() OVER (PARTITION BY ledger_id, month_start ORDER BY place) AS goal_no,
       goal_type, category, target::DECIMAL(28, 2) AS target_value
FROM goals
