SELECT ledger_id, date_trunc('month', day)::DATE AS month_start, clean.txn_type, clean.category,
       sum(clean.amount)::DECIMAL(28, 2) AS amount, count(*) AS txn_count,
       max(synced_at) AS last_synced_at
FROM clean_transactions AS clean
JOIN ledger_rows USING (ledger_id, row_no)
WHERE day IS NOT NULL
GROUP BY ALL
