WITH latest AS (
    SELECT *, round(coef, 6) AS rounded
    FROM ridge_coefficients
    QUALIFY fold = max(fold) OVER (PARTITION BY ledger_id)
)
SELECT ledger_id, feature, fold, coef,
       row_number() OVER (PARTITION BY ledger_id ORDER BY abs(rounded) DESC, feature_no)::INT
           AS abs_rank,
       row_number() OVER (PARTITION BY ledger_id ORDER BY rounded, feature_no)::INT AS signed_rank,
       rounded > 0 AS is_positive
FROM latest
