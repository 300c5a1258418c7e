-- The new month's goals without their wording and the draw of those to display.
WITH goals AS (
    SELECT ledger_id, -1 AS place, 'balance_min' AS goal_type, target_value, '' AS category,
           NULL AS baseline
    FROM balance_goal
    UNION ALL
    SELECT ledger_id, 0, 'event_count_max', target_value, '', NULL
    FROM event_count_goal
    JOIN all_ledgers USING (ledger_id)
    UNION ALL
    SELECT ledger_id, category_no, 'category_reduce', target_value, category, baseline
    FROM category_goals
)
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY place) AS goal_no, goal_type,
       target_value, category, baseline, DATE '2025-07-01' AS goal_month,
       TIMESTAMP '2025-07-03 06:00:00' AS created_at
FROM goals
