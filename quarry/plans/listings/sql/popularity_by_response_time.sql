SELECT nullif(host_response_time, 'N/A') AS host_response_time, count(*) AS listings,
       avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE nullif(host_response_time, 'N/A') IS NOT NULL
GROUP BY nullif(host_response_time, 'N/A')
ORDER BY mean_booked_ratio NULLS LAST, host_response_time
