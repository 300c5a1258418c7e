WITH entries AS (
    SELECT ledger_id, 'params' AS sheet, row_no, param_name AS entry_name, param_value AS value_text
    FROM param_rows
    UNION ALL
    SELECT ledger_id, 'metrics', row_no, metric, metric_value FROM metric_rows
)
SELECT ledger_id, sheet, entry_name, value_text, number AS value_num
FROM entries
LEFT JOIN stored_numbers ON cell = value_text
WHERE entry_name <> '' AND value_text IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY ledger_id, sheet, entry_name)
