SELECT ledger_id, category, category_no, amount AS baseline,
       (round_even(amount * 0.09, 0) * 10)::DECIMAL(28, 2) AS target_value
FROM category_ranking
JOIN goal_categories USING (category)
WHERE amount >= 1000
