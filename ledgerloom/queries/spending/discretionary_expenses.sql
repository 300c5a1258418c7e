SELECT *
FROM clean_transactions
WHERE txn_type = '支出' AND category NOT IN ('股票', '固定帳單')
