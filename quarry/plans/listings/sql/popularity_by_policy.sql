SELECT cancellation_policy, avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE cancellation_policy IS NOT NULL GROUP BY cancellation_policy
