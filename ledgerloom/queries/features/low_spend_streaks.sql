WITH flagged AS (
    SELECT ledger_id, day, amount, coalesce(weekday_p25, expanding_p25) AS baseline,
           coalesce((amount * 100)::DOUBLE / 100 < baseline, false)::INT AS is_low_raw
    FROM daily_spend
    JOIN weekday_baseline USING (ledger_id, day)
    JOIN expanding_baseline USING (ledger_id, day)
), shifted AS (
    SELECT *, lag(is_low_raw, 1, 0) OVER (PARTITION BY ledger_id ORDER BY day) AS is_low
    FROM flagged
), runs AS (
    SELECT *, sum(1 - is_low) OVER (PARTITION BY ledger_id ORDER BY day) AS run_no FROM shifted
)
SELECT * EXCLUDE (run_no),
       sum(is_low) OVER (PARTITION BY ledger_id, run_no ORDER BY day)::INT AS low_spend_streak
FROM runs
