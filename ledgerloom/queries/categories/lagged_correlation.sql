SELECT * EXCLUDE (probability), round(abs(probability), 6) AS p_value,
       coalesce(probability < 0.05, false) AS is_significant
FROM lagged_tests
