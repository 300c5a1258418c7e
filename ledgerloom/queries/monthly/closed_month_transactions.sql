SELECT ledger_id, row_no, ts, txn_type, category, amount
FROM clean_transactions
WHERE ts >= TIMESTAMP '2025-06-01' AND ts < TIMESTAMP '2025-07-01'
