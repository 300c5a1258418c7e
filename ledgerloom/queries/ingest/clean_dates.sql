WITH fields AS (
    SELECT ledger_id, row_no,
           regexp_extract(
               txn_date,
               '^[\p{Z}\t-\r\x85]*(\d{4})[-/](\d\d?)[-/](\d\d?)'
                   || '(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?[\p{Z}\t-\r\x85]*$',
               ['y', 'm', 'd', 'hh', 'mm', 'ss']) AS f
    FROM ledger_rows
), numbers AS (
    SELECT ledger_id, row_no,
           list_transform([f.y, f.m, f.d, f.hh, f.mm, f.ss], lambda x: ('0' || x)::INT) AS n
    FROM fields
)
SELECT ledger_id, row_no,
       CASE WHEN n[1] BETWEEN 1678 AND 2261 AND n[4] < 24 AND n[5] < 60 AND n[6] < 60
            THEN try(make_timestamp(n[1], n[2], n[3], n[4], n[5], n[6]))
       END AS ts,
       ts::DATE AS day
FROM numbers
