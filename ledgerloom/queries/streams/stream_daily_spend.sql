SELECT ledger_id, entry_date,
       coalesce(sum(amount) FILTER (NOT is_large), 0)::DECIMAL(28, 2) AS habitual_amount,
       count(*) FILTER (NOT is_large) AS habitual_count,
       coalesce(sum(amount) FILTER (is_large), 0)::DECIMAL(28, 2) AS large_amount,
       count(*) FILTER (is_large) AS large_count
FROM split_live_entries
WHERE is_counted AND entry_date IS NOT NULL
GROUP BY ledger_id, entry_date
