-- The backtest's folds, and as fold -1 the last 90 days with the day after them.
WITH closing AS (
    SELECT ledger_id, day, amount, idx - max(idx) OVER (PARTITION BY ledger_id) + 89 AS pos
    FROM feature_table
    WHERE ledger_id IN (SELECT ledger_id FROM walk_forward_folds)
)
SELECT ledger_id, fold, day, pos, amount FROM walk_forward_folds
UNION ALL
SELECT ledger_id, -1, day, pos, amount FROM closing WHERE pos >= 0
UNION ALL
SELECT ledger_id, -1, day + 1, 90, NULL FROM closing WHERE pos = 89
