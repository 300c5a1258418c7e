-- One row per day of a fold and feature.
WITH endings AS (
    SELECT ledger_id, max(day) + 1 AS next_day,
           list((amount * 100)::DOUBLE ORDER BY day DESC) AS cents,
           arg_max(is_low_raw * (low_spend_streak + 1), day) AS streak
    FROM low_spend_streaks
    GROUP BY ledger_id
), inputs AS (
    SELECT ledger_id, day,
           [day_of_week, is_weekend, lag_1, lag_7, rolling_mean_3, rolling_mean_7,
            days_to_month_end, days_to_payday, low_spend_streak]::DOUBLE[] AS inputs
    FROM feature_table
    UNION ALL
    SELECT ledger_id, next_day,
           [isodow(next_day) - 1, (isodow(next_day) > 5)::INT, cents[1] / 100, cents[7] / 100,
            list_sum(cents[1:3]) / 300, list_sum(cents[1:7]) / 700, last_day(next_day) - next_day,
            if(day(next_day) <= 5, 5 - day(next_day), last_day(next_day) - next_day + 5), streak]
    FROM endings
)
SELECT ledger_id, fold, day, pos, amount, unnest(range(1, 10))::INT AS feature_no,
       unnest(['DayOfWeek', 'IsWeekend', 'Lag_1', 'Lag_7', 'Rolling_Mean_3', 'Rolling_Mean_7',
               'DaysToMonthEnd', 'DaysToPayday', 'Low_Spend_Streak']) AS feature,
       unnest(inputs) AS value
FROM fold_days
JOIN inputs USING (ledger_id, day)
