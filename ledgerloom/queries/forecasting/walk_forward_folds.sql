WITH folds AS (
    SELECT ledger_id, unnest(range((count(*) - 90) // 30))::INT AS fold
    FROM feature_table
    GROUP BY ledger_id
)
SELECT ledger_id, fold, day, idx - 30 * fold AS pos, if(pos < 90, 'train', 'test') AS fold_role,
       amount
FROM feature_table
JOIN folds USING (ledger_id)
WHERE pos BETWEEN 0 AND 119
