WITH headers AS (
    SELECT ledger_id, row_no AS header_row_no, cells AS header
    FROM centroid_rows
    QUALIFY row_no = min(row_no) OVER (PARTITION BY ledger_id)
), grid AS (
    SELECT *, unnest(range(6, len(header) + 1)) AS position
    FROM centroid_rows
    JOIN headers USING (ledger_id)
    WHERE row_no > header_row_no AND regexp_full_match(cells[1], '-*[0-9]+')
)
SELECT ledger_id, row_no, (position - 5)::INT AS category_no,
       cells[1] AS cluster_id, cells[2] AS cluster_name,
       days.number AS day_count, shares.number AS share_pct, totals.number AS mean_total,
       coalesce(header[position], '') AS category, centres.number AS centre
FROM grid
LEFT JOIN stored_numbers AS days ON days.cell = cells[3]
LEFT JOIN stored_numbers AS shares ON shares.cell = cells[4]
LEFT JOIN stored_numbers AS totals ON totals.cell = cells[5]
LEFT JOIN stored_numbers AS centres ON centres.cell = cells[position]
