SELECT ledger_id, category, amount,
       row_number() OVER (PARTITION BY ledger_id ORDER BY ranking.rank_no)::INT AS rank_no
FROM category_ranking AS ranking
WHERE category NOT IN ('股票', '固定帳單')
