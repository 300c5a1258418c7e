-- The advice without its wording.
SELECT ledger_id, 1 AS seq, if(balance < 0, 'deficit', 'surplus') AS advice_code,
       NULL AS category, abs(balance) AS amount, NULL AS share
FROM monthly_balance
UNION ALL
SELECT ledger_id, 2,
       CASE WHEN category IN ('股票', '固定帳單') THEN 'fixed'
            WHEN expense > 0 AND 5 * amount > 2 * expense THEN 'concentrated'
            ELSE 'diversified' END,
       category, amount, share
FROM category_ranking
JOIN monthly_balance USING (ledger_id)
WHERE rank_no = 1
