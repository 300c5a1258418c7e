WITH counted AS (
    SELECT ledger_id, date_trunc('month', day)::DATE AS month_start, model_row_no, cluster_id,
           cluster_name, count(*) AS day_count
    FROM stored_model_scoring
    GROUP BY ALL
)
SELECT *, day_count / sum(day_count) OVER (PARTITION BY ledger_id, month_start) AS day_share
FROM counted
