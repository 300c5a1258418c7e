SELECT ledger_id, day AS last_day, count(*) OVER ledger AS day_count, amount, baseline, is_low_raw,
       low_spend_streak, max(low_spend_streak) OVER ledger AS longest_streak
FROM low_spend_streaks
WINDOW ledger AS (PARTITION BY ledger_id)
QUALIFY day = max(day) OVER ledger
