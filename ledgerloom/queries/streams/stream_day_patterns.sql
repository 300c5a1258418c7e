WITH sums AS (
    SELECT ledger_id, entry_date, category, sum(amount)::DOUBLE AS x
    FROM split_live_entries
    WHERE is_counted AND NOT is_large
    GROUP BY ALL
)
SELECT ledger_id, entry_date, model_row_no, cluster_id, cluster_name,
       sqrt(sum(pow((coalesce(x, 0) - centre) / scale, 2))) AS distance
FROM stream_daily_spend
JOIN usable_centres USING (ledger_id)
LEFT JOIN sums USING (ledger_id, entry_date, category)
GROUP BY ledger_id, entry_date, model_row_no, cluster_id, cluster_name
QUALIFY row_number()
    OVER (PARTITION BY ledger_id, entry_date ORDER BY round(distance, 9), model_row_no) = 1
