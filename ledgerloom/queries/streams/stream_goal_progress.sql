SELECT *,
       coalesce(goal_type IN ('category_reduce', 'event_count_max')
                AND progress_value > target_value, false) AS is_over_limit
FROM goal_progress
