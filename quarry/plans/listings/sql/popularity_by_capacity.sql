SELECT accommodates, avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE accommodates < 7 GROUP BY accommodates
