WITH errors AS (
    SELECT ledger_id, 1 AS model_no, ewma_mae AS mae FROM naive_forecasts
    UNION ALL
    SELECT ledger_id, 2, median_mae FROM naive_forecasts
    UNION ALL
    SELECT ledger_id, 3, avg(abs_error) FROM ridge_forecast GROUP BY ledger_id, fold
), scores AS (
    SELECT ledger_id, model_no, ['EWMA均線', '中位數模型', 'Ridge迴歸'][model_no] AS model_name,
           count(mae) AS fold_count, avg(mae) AS mae
    FROM (SELECT DISTINCT ledger_id, unnest([1, 2, 3]) AS model_no FROM daily_spend)
    LEFT JOIN errors USING (ledger_id, model_no)
    GROUP BY ALL
)
SELECT *, fold_count > 0 AND row_number() OVER contest = 1 AS is_winner
FROM scores
WINDOW contest AS (PARTITION BY ledger_id ORDER BY round_even(round(mae * 10, 8), 0), model_no)
