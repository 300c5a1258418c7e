SELECT ledger_id, a.category AS category_a, b.category AS category_b, count(*) AS day_count,
       CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
            THEN corr(a.amount, b.amount)
       END AS r
FROM category_day_matrix AS a
JOIN category_day_matrix AS b USING (ledger_id, day)
WHERE a.category < b.category
GROUP BY ALL
