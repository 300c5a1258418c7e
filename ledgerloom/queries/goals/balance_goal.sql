SELECT ledger_id, balance,
       (round_even(greatest(balance, 0) * 0.009, 0) * 100)::DECIMAL(28, 2) AS target_value,
       if(balance < 0, 'turn_positive', 'stay_positive') AS aim
FROM monthly_balance
