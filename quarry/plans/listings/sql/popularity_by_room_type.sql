SELECT room_type, avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE room_type IS NOT NULL GROUP BY room_type
ORDER BY mean_booked_ratio NULLS LAST, room_type
