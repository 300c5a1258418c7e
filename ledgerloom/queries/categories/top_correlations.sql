SELECT ledger_id, row_number() OVER strongest::INT AS rank_no, category_a, category_b, r
FROM category_correlation
WHERE r IS NOT NULL
WINDOW strongest AS (PARTITION BY ledger_id ORDER BY round(abs(r), 9) DESC, category_a, category_b)
QUALIFY rank_no <= 10
