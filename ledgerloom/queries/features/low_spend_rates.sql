SELECT ledger_id, count(*) AS day_count,
       sum(is_low_raw) / count(*) AS raw_rate,
       sum(is_low) / count(*) AS shifted_rate,
       count(*) FILTER (low_spend_streak >= 2) / count(*) AS streak2_rate,
       count(*) FILTER (low_spend_streak >= 3) / count(*) AS streak3_rate
FROM low_spend_streaks
GROUP BY ledger_id
