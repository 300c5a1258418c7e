SELECT ledger_id,
       count(*) AS row_count,
       count(*) FILTER (NOT is_readable) AS bad_amounts,
       count(*) FILTER (day IS NULL) AS bad_dates,
       count(*) FILTER (clean.txn_type NOT IN ('支出', '收入')) AS other_types,
       count(*) FILTER (clean.category = '') AS blank_categories,
       count(*) FILTER (clean.category <> coalesce(raw.category, '')) AS padded_categories,
       count(*) - count(DISTINCT list_transform(
           [raw.txn_date, raw.txn_type, raw.category, raw.amount], lambda cell: coalesce(cell, '')
       )) AS repeated_entries,
       min(day) AS first_day,
       max(day) AS last_day
FROM ledger_rows AS raw
JOIN clean_transactions AS clean USING (ledger_id, row_no)
JOIN clean_amounts USING (ledger_id, row_no)
GROUP BY ledger_id
