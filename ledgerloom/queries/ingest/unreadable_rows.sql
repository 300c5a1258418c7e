SELECT ledger_id, row_no, txn_date, txn_type, category, raw.amount,
       concat_ws(', ', CASE WHEN NOT is_readable THEN 'unreadable amount' END,
                 CASE WHEN day IS NULL THEN 'unreadable date' END) AS reason
FROM ledger_rows AS raw
JOIN clean_amounts USING (ledger_id, row_no)
JOIN clean_dates USING (ledger_id, row_no)
WHERE NOT is_readable OR day IS NULL
