SELECT ledger_id, month_start,
       coalesce(sum(amount) FILTER (txn_type = '收入'), 0)::DECIMAL(28, 2) AS income,
       coalesce(sum(amount) FILTER (txn_type = '支出'), 0)::DECIMAL(28, 2) AS expense,
       (income - expense)::DECIMAL(28, 2) AS balance,
       sum(txn_count)::BIGINT AS txn_count
FROM monthly_totals_merge
WHERE txn_type IN ('收入', '支出')
GROUP BY ledger_id, month_start
