WITH sums AS (
    SELECT ledger_id, category, sum(amount)::DECIMAL(28, 2) AS amount
    FROM closed_month_transactions
    WHERE txn_type = '支出'
    GROUP BY ALL
)
SELECT ledger_id, category, amount, if(expense > 0, amount / expense, 0) AS share,
       row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, category)::INT AS rank_no
FROM sums
JOIN monthly_balance USING (ledger_id)
