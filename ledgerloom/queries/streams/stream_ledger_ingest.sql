SELECT clean_transactions.*, synced_at, (synced_at::DATE - day)::INT AS days_late
FROM clean_transactions
JOIN ledger_rows USING (ledger_id, row_no)
