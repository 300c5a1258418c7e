WITH stored AS (
    SELECT ledger_id, map(list(sheet || ':' || entry_name), list(value_text)) AS texts
    FROM stored_key_values
    GROUP BY ledger_id
), goal_counts AS (
    SELECT ledger_id, count(*) AS goal_count FROM new_goal_targets GROUP BY ledger_id
)
SELECT monthly_balance.*,
       coalesce(texts['params:基礎消費水位(STL)'], 'N/A') AS trend_level,
       coalesce(texts['params:30天趨勢漂移'], 'N/A') AS trend_drift,
       coalesce(texts['metrics:model_top_feature'], 'N/A') AS top_feature,
       coalesce(texts['metrics:event_lambda_monthly'], 'N/A') AS event_rate,
       coalesce(texts['metrics:model_best_winner'], 'N/A') AS best_model,
       ratio AS weekend_ratio, coalesce(is_low, false) AS weekend_alert, goal_count
FROM monthly_balance
JOIN goal_counts USING (ledger_id)
LEFT JOIN stored USING (ledger_id)
LEFT JOIN weekend_lead_alert USING (ledger_id)
