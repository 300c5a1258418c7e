WITH updates AS (
    SELECT ledger_id, 1 AS seq, '大額事件門檻(P95)' AS param_name, threshold FROM exact_thresholds
    UNION ALL
    SELECT ledger_id, 2, '上次校準日期', NULL FROM all_ledgers
), last_rows AS (
    SELECT ledger_id, row_no, param_name, description, exact_number AS stored
    FROM param_rows
    LEFT JOIN stored_numbers ON cell = param_value
    QUALIFY row_no = max(row_no) OVER (PARTITION BY ledger_id, param_name)
), sheet_ends AS (
    SELECT ledger_id, max(row_no) AS sheet_end FROM param_rows GROUP BY ledger_id
), written AS (
    SELECT ledger_id,
           coalesce(last_rows.row_no, coalesce(sheet_end, 0) + count(*)
               FILTER (last_rows.row_no IS NULL) OVER (PARTITION BY ledger_id ORDER BY seq))
               AS row_no,
           param_name,
           if(seq = 2, '2025-07-03',
              (round_even(coalesce(threshold * 3 + stored * 7, threshold * 10), 0)::BIGINT * 0.1)
                  ::VARCHAR) AS param_value,
           if(last_rows.row_no IS NULL, 'Maintained by the calibration job.', description)
               AS description,
           if(last_rows.row_no IS NULL, 'inserted', 'updated') AS action
    FROM updates
    LEFT JOIN last_rows USING (ledger_id, param_name)
    LEFT JOIN sheet_ends USING (ledger_id)
)
SELECT * FROM written
UNION ALL
SELECT ledger_id, row_no, param_name, param_value, description, 'kept'
FROM param_rows
ANTI JOIN written USING (ledger_id, row_no)
