-- The lagged correlations with their unrounded probability under Student's t.
WITH pairs AS (
    SELECT a.ledger_id, a.category AS category_a, b.category AS category_b, lag_days,
           count(*) AS overlap_days,
           CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
                THEN greatest(least(corr(a.amount, b.amount), 1), -1)
           END AS r
    FROM (SELECT *, unnest([1, 2, 3]) AS lag_days FROM category_day_matrix) AS a
    JOIN category_day_matrix AS b
        ON b.ledger_id = a.ledger_id AND b.day = a.day + lag_days AND b.category <> a.category
    GROUP BY ALL
    HAVING count(*) >= 30
), halves AS (
    SELECT *, overlap_days % 2 / 2 AS half FROM pairs
)
SELECT * EXCLUDE (half),
       1 - 4 * half * asin(abs(r)) / pi() - abs(r) / sqrt(pi()) * list_sum(list_transform(
           range(overlap_days // 2 - 1),
           lambda k: exp(lgamma(k + half + 0.5) - lgamma(k + half + 1)) * pow(1 - r * r, k + half)
       )) AS probability
FROM halves
