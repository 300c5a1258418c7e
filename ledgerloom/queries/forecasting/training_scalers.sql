SELECT ledger_id, fold, feature, feature_no, min(value) = max(value) AS is_constant,
       if(is_constant, min(value), avg(value)) AS mean,
       if(is_constant, 1, stddev_pop(value)) AS scale
FROM fold_features
WHERE pos < 90
GROUP BY ledger_id, fold, feature, feature_no
