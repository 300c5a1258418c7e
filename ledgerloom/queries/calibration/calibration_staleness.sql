WITH stamps AS (
    SELECT ledger_id, try_cast(value_text AS DATE) AS calibrated_on
    FROM stored_key_values
    WHERE sheet = 'params' AND entry_name = '上次校準日期' AND isfinite(calibrated_on)
), thresholds AS (
    SELECT ledger_id, value_num AS stored_threshold
    FROM stored_key_values
    WHERE sheet = 'params' AND entry_name = '大額事件門檻(P95)' AND value_num IS NOT NULL
), marked AS (
    SELECT ledger_id, calibrated_on, stored_threshold,
           coalesce(synced_at::DATE > calibrated_on, synced_at IS NOT NULL) AS is_new,
           coalesce(expenses.amount, 0) > stored_threshold AS is_above
    FROM discretionary_expenses AS expenses
    JOIN ledger_rows USING (ledger_id, row_no)
    FULL JOIN stamps USING (ledger_id)
    FULL JOIN thresholds USING (ledger_id)
)
SELECT ledger_id, calibrated_on, stored_threshold,
       (DATE '2025-07-03' - calibrated_on)::INT AS age_days,
       count(*) FILTER (is_new) AS new_expenses,
       sum(is_new::INT * is_above::INT)::BIGINT AS new_events,
       new_events / nullif(new_expenses, 0) AS event_share
FROM marked
GROUP BY ledger_id, calibrated_on, stored_threshold
