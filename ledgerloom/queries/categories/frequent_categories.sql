SELECT ledger_id, category, count(*) AS txn_count, count(day) AS dated_count,
       count(*) >= 20 AS is_frequent
FROM spend_split
WHERE NOT is_large
GROUP BY ledger_id, category
