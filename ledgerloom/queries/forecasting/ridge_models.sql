-- The penalized normal equations, solved by nine steps of Gauss-Jordan elimination.
WITH RECURSIVE training AS (
    SELECT ledger_id, fold, day,
           avg(amount) OVER (PARTITION BY ledger_id, fold) AS intercept,
           list((value - mean) / scale ORDER BY feature_no) || [amount - intercept] AS z
    FROM fold_features
    JOIN training_scalers USING (ledger_id, fold, feature_no)
    WHERE pos < 90
    GROUP BY ledger_id, fold, day, amount
), elimination AS (
    SELECT ledger_id, fold, intercept, 1 AS step,
           list_transform(range(1, 10), lambda i: list_transform(range(1, 11), lambda j:
               list_sum(list_transform(days, lambda z: z[i] * z[j])) + (i = j)::INT)) AS m
    FROM (SELECT ledger_id, fold, intercept, list(z) AS days FROM training GROUP BY ALL)
    UNION ALL
    SELECT ledger_id, fold, intercept, step + 1,
           list_transform(m, lambda line, i: list_transform(line, lambda cell, j:
               if(i = step, cell / m[step][step], cell - line[step] * m[step][j] / m[step][step])))
    FROM elimination
    WHERE step <= 9
)
SELECT ledger_id, fold, feature, feature_no, mean, scale, m[feature_no][10] AS coef, intercept
FROM elimination
JOIN training_scalers USING (ledger_id, fold)
WHERE step = 10
