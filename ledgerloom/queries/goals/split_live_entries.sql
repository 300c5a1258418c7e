WITH thresholds AS (
    SELECT ledger_id, value_num AS threshold
    FROM stored_key_values
    WHERE sheet = 'params' AND entry_name = '大額事件門檻(P95)'
), cleaned AS (
    SELECT ledger_id, logged_at, entry_date, txn_type,
           regexp_replace(coalesce(category, ''), '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g')
               AS category,
           coalesce(amount, 0) AS amount
    FROM live_entries
)
SELECT *, coalesce(txn_type = '支出' AND category NOT IN ('股票', '固定帳單'), false) AS is_counted,
       is_counted AND coalesce(amount > threshold, false) AS is_large
FROM cleaned
LEFT JOIN thresholds USING (ledger_id)
