-- The stored centres with their scales, of the models that have all of both.
WITH scalers AS (
    SELECT ledger_id, arg_max(cells, row_no) AS cells
    FROM centroid_rows
    WHERE cells[1] = 'SCALER_STD'
    GROUP BY ledger_id
)
SELECT ledger_id, row_no AS model_row_no, cluster_id, cluster_name, category_no, category, centre,
       number AS scale
FROM stored_cluster_model
JOIN scalers USING (ledger_id)
LEFT JOIN stored_numbers ON cell = cells[category_no + 5]
QUALIFY bool_and(centre IS NOT NULL AND coalesce(number > 0, false)) OVER (PARTITION BY ledger_id)
