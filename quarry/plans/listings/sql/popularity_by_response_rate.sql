SELECT host_response_rate, avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE host_response_rate IS NOT NULL GROUP BY host_response_rate
