SELECT ledger_id, day, model_row_no, cluster_id, cluster_name,
       sqrt(sum(pow((x - centre) / scale, 2))) AS distance
FROM stored_model_terms
GROUP BY ledger_id, day, model_row_no, cluster_id, cluster_name
QUALIFY row_number()
    OVER (PARTITION BY ledger_id, day ORDER BY round(distance, 9), model_row_no) = 1
