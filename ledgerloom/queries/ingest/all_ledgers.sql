SELECT DISTINCT ledger_id FROM ledger_rows
