SELECT ledger_id, row_no, day, category, amount, limits.threshold::DOUBLE AS threshold,
       amount > limits.threshold AS is_large
FROM discretionary_expenses
JOIN exact_thresholds AS limits USING (ledger_id)
