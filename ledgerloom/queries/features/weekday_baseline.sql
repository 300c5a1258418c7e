SELECT ledger_id, day, count(*) OVER earlier::INT AS history_days,
       CASE WHEN count(*) OVER earlier >= 4
            THEN quantile_cont((amount * 100)::DOUBLE, 0.25) OVER earlier / 100
       END AS weekday_p25
FROM daily_spend
WINDOW earlier AS (
    PARTITION BY ledger_id, isodow(day) ORDER BY day ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
)
