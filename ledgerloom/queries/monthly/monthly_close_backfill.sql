WITH months AS (
    SELECT ledger_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM monthly_totals_merge
    GROUP BY ledger_id
), balances AS (
    SELECT ledger_id, month_start,
           coalesce(sum(amount) FILTER (txn_type = '收入'), 0)::DECIMAL(28, 2) AS income,
           coalesce(sum(amount) FILTER (txn_type = '支出'), 0)::DECIMAL(28, 2) AS expense,
           (income - expense)::DECIMAL(28, 2) AS balance
    FROM months
    LEFT JOIN monthly_totals_merge USING (ledger_id, month_start)
    GROUP BY ledger_id, month_start
), largest AS (
    SELECT ledger_id, month_start, category, amount
    FROM monthly_totals_merge
    WHERE txn_type = '支出'
    QUALIFY row_number() OVER (PARTITION BY ledger_id, month_start ORDER BY -amount, category) = 1
)
SELECT balances.*,
       sum(balance) OVER (PARTITION BY ledger_id ORDER BY month_start)::DECIMAL(28, 2)
           AS running_balance,
       category AS top_category,
       CASE WHEN category IS NOT NULL THEN if(expense > 0, amount / expense, 0) END AS top_share,
       if(balance < 0, 'deficit', 'surplus') AS balance_advice,
       CASE WHEN category IN ('股票', '固定帳單') THEN 'fixed'
            WHEN expense > 0 AND 5 * amount > 2 * expense THEN 'concentrated'
            WHEN category IS NOT NULL THEN 'diversified' END AS category_advice
FROM balances
LEFT JOIN largest USING (ledger_id, month_start)
