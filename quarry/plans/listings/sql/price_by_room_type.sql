SELECT year, month, room_type, avg(price) AS mean_price
FROM priced WHERE year IS NOT NULL AND month IS NOT NULL AND room_type IS NOT NULL
GROUP BY year, month, room_type
