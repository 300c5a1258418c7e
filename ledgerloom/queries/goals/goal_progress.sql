WITH goals AS (
    SELECT ledger_id, goal_no, goal_type, target_value,
           regexp_replace(coalesce(category, ''), '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g')
               AS goal_category
    FROM goal_rows
), measured AS (
    SELECT ledger_id, goal_no, goal_type, target_value,
           coalesce(sum(CASE
               WHEN goal_type = 'balance_min' AND txn_type = '收入' THEN amount
               WHEN goal_type = 'balance_min' AND txn_type = '支出' THEN -amount
               WHEN goal_type = 'category_reduce' AND txn_type = '支出' AND category = goal_category
                   THEN amount
               WHEN goal_type = 'event_count_max' AND is_large THEN 1
           END), 0)::DECIMAL(28, 2) AS progress_value
    FROM goals
    LEFT JOIN (SELECT * FROM split_live_entries WHERE entry_date >= '2025-07-01') USING (ledger_id)
    GROUP BY ALL
)
SELECT *,
       least(coalesce(progress_value / nullif(target_value, 0), 0),
             if(goal_type = 'balance_min', 1, NULL)) AS progress_ratio
FROM measured
