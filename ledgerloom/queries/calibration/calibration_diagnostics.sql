WITH entries AS (
    SELECT ledger_id, 1 AS section_no, unnest([1, 2, 3]) AS item_no, '模型健檢' AS section_name,
           unnest(['is_low_raw邊際觸發率', 'Low_Spend_Streak≥2佔比', 'Low_Spend_Streak≥3佔比']) AS item,
           unnest([raw_rate, streak2_rate, streak3_rate]) * 100 AS value, 10 AS steps,
           unnest(['理論應接近25%', '理論預期約6%', '理論預期約1.5%']) AS note
    FROM low_spend_rates
    UNION ALL
    SELECT ledger_id, 2, abs_rank, 'Ridge係數排序', feature, coef, 10,
           if(is_positive, '正相關', '負相關')
    FROM feature_importance
    UNION ALL
    SELECT ledger_id, 3, rank_no, '同日類別關聯', category_a || '×' || category_b, r, 1000, ''
    FROM top_correlations
    UNION ALL
    SELECT ledger_id, 4, rank_no, '滯後類別關聯',
           category_a || '(t)→' || category_b || '(t+' || lag_days || ')', lagged_tests.r, 1000,
           printf('p=%.3f, %s', abs(probability), if(is_significant, 'p<0.05', '不顯著'))
    FROM top_lagged_correlations
    JOIN lagged_tests USING (ledger_id, category_a, category_b, lag_days)
)
SELECT ledger_id,
       row_number() OVER (PARTITION BY ledger_id ORDER BY section_no, item_no)::INT AS seq,
       section_name, item, round_even(round(value * steps, 7), 0) / steps AS item_value, note,
       TIMESTAMP '2025-07-03 06:00:00' AS updated_at
FROM entries
