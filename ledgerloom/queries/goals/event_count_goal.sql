SELECT ledger_id, value_num AS stored_rate, round_even(value_num, 0)::BIGINT AS target_value
FROM stored_key_values
WHERE sheet = 'metrics' AND entry_name = 'event_lambda_monthly' AND value_num IS NOT NULL
