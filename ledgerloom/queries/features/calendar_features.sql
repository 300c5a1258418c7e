SELECT ledger_id, day, (isodow(day) - 1)::INT AS day_of_week, (isodow(day) > 5)::INT AS is_weekend,
       (last_day(day) - day)::INT AS days_to_month_end,
       if(dayofmonth(day) <= 5, 5 - dayofmonth(day), days_to_month_end + 5)::INT AS days_to_payday
FROM daily_spend
