SELECT property_type, avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE property_type IS NOT NULL GROUP BY property_type
ORDER BY mean_booked_ratio NULLS LAST, property_type
