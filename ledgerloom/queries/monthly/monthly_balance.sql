SELECT ledger_id, DATE '2025-06-01' AS period_start, DATE '2025-06-30' AS period_end,
       coalesce(sum(amount) FILTER (txn_type = '收入'), 0)::DECIMAL(28, 2) AS income,
       coalesce(sum(amount) FILTER (txn_type = '支出'), 0)::DECIMAL(28, 2) AS expense,
       (income - expense)::DECIMAL(28, 2) AS balance
FROM all_ledgers
LEFT JOIN closed_month_transactions USING (ledger_id)
GROUP BY ledger_id
