SELECT ledger_id, day, (row_number() OVER (PARTITION BY ledger_id ORDER BY day) - 1)::INT AS idx,
       lags.amount, day_of_week, is_weekend, lag_1, lag_7, rolling_mean_3, rolling_mean_7,
       days_to_month_end, days_to_payday, low_spend_streak
FROM lag_rolling_features AS lags
JOIN calendar_features USING (ledger_id, day)
JOIN low_spend_streaks USING (ledger_id, day)
WHERE baseline IS NOT NULL
