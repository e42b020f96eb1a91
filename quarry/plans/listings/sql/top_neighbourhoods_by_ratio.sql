SELECT neighbourhood_cleansed, avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
HAVING avg(booked_ratio) IS NOT NULL
ORDER BY mean_booked_ratio DESC, neighbourhood_cleansed LIMIT 21
