SELECT ledger_id, row_no, ts, day, coalesce(txn_type, '') AS txn_type,
       regexp_replace(coalesce(category, ''), '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g')
           AS category,
       clean_amounts.amount
FROM ledger_rows
JOIN clean_amounts USING (ledger_id, row_no)
JOIN clean_dates USING (ledger_id, row_no)
