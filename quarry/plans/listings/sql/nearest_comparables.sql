WITH placed AS (
    SELECT id, room_type, accommodates, radians(latitude) AS lat, radians(longitude) AS lon,
           CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price
    FROM listings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.id, b.id AS comparable_id, a.price, b.price AS comparable_price,
           CAST(round(2 * 6371000 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
    FROM placed a JOIN placed b USING (room_type, accommodates)
    WHERE a.id <> b.id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_m, comparable_id) AS rank
    FROM pairs
)
SELECT id, rank, comparable_id, distance_m, price, comparable_price
FROM ranked
WHERE rank <= 10
