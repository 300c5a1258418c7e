WITH stripped AS (
    SELECT ledger_id, row_no, regexp_replace(amount, '[NT$,\p{Z}\t-\r\x85]', '', 'g') AS text
    FROM ledger_rows
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN if(abs(try_cast(text AS DOUBLE)) < 0.001, 0, try_cast(text AS DECIMAL(18, 2)))
           END AS money
    FROM stripped
)
SELECT ledger_id, row_no, coalesce(money, 0)::DECIMAL(18, 2) AS amount,
       money IS NOT NULL AS is_readable
FROM parsed
