SELECT all_ledgers.ledger_id,
       coalesce(one.category_a || '×' || one.category_b, '資料不足') AS first_pair,
       coalesce(round_even(round(one.r * 1000, 6), 0) / 1000, 0) AS first_r,
       coalesce(two.category_a || '×' || two.category_b, '資料不足') AS second_pair,
       coalesce(round_even(round(two.r * 1000, 6), 0) / 1000, 0) AS second_r,
       coalesce(later.category_a || '(t)→' || later.category_b || '(t+' || lag_days || ')',
                '資料不足') AS lagged_pair,
       coalesce(round_even(round(later.r * 1000, 6), 0) / 1000, 0) AS lagged_r
FROM all_ledgers
LEFT JOIN top_correlations AS one ON one.ledger_id = all_ledgers.ledger_id AND one.rank_no = 1
LEFT JOIN top_correlations AS two ON two.ledger_id = all_ledgers.ledger_id AND two.rank_no = 2
LEFT JOIN top_lagged_correlations AS later
    ON later.ledger_id = all_ledgers.ledger_id AND later.rank_no = 1
