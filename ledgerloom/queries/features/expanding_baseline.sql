SELECT ledger_id, day, count(*) OVER earlier::INT AS history_days,
       CASE WHEN count(*) OVER earlier >= 4
            THEN quantile_cont((amount * 100)::DOUBLE, 0.25) OVER earlier / 100
       END AS expanding_p25
FROM daily_spend
WINDOW earlier AS (
    PARTITION BY ledger_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
