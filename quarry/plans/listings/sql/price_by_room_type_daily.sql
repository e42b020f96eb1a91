SELECT date, room_type, avg(price) AS mean_price
FROM priced WHERE room_type IS NOT NULL GROUP BY date, room_type
