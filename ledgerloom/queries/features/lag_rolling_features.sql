SELECT ledger_id, day, amount,
       lag(amount, 1, 0) OVER series AS lag_1,
       lag(amount, 7, 0) OVER series AS lag_7,
       coalesce(sum(amount * 100) OVER last_3 / (100 * count(*) OVER last_3), 0) AS rolling_mean_3,
       coalesce(sum(amount * 100) OVER last_7 / (100 * count(*) OVER last_7), 0) AS rolling_mean_7
FROM daily_spend
WINDOW series AS (PARTITION BY ledger_id ORDER BY day),
       last_3 AS (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       last_7 AS (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
