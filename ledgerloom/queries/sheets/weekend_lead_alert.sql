WITH ordered AS (
    SELECT ledger_id,
           list(feature ORDER BY abs(coef) DESC, row_no) AS features,
           list(abs(coef) ORDER BY abs(coef) DESC, row_no) AS sizes
    FROM stored_coefficient_ranking
    WHERE coef IS NOT NULL
    GROUP BY ledger_id
    HAVING features[1] = 'IsWeekend' AND sizes[2] > 0
)
SELECT ledger_id, features[2] AS runner_up, sizes[1] / sizes[2] AS ratio,
       coalesce(2 * sizes[1]::DECIMAL(26, 9) < 3 * sizes[2]::DECIMAL(26, 9), false) AS is_low
FROM (SELECT DISTINCT ledger_id FROM diagnostic_rows)
LEFT JOIN ordered USING (ledger_id)
