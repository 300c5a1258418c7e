-- The four cells of every row below a valid header, in the layout of ledger_rows.
WITH headers AS (
    SELECT ledger_id, row_no AS header_row_no, cells AS header
    FROM import_grids
    QUALIFY row_no = min(row_no) OVER (PARTITION BY ledger_id)
)
SELECT ledger_id, row_no,
       cells[list_position(header, 'Date')] AS txn_date,
       cells[list_position(header, 'Type')] AS txn_type,
       cells[list_position(header, 'Category')] AS category,
       cells[list_position(header, 'Amount')] AS amount
FROM import_grids
JOIN headers USING (ledger_id)
WHERE row_no > header_row_no
  AND list_sort(list_filter(header, lambda name: name IN ('Date', 'Type', 'Category', 'Amount')))
      = ['Amount', 'Category', 'Date', 'Type']
