SELECT ledger_id, logged_at, entry_date, category, amount, threshold, amount - threshold AS excess
FROM split_live_entries
WHERE is_large
