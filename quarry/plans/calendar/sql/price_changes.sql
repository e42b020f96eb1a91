WITH p AS (
    SELECT listing_id, date, CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price
    FROM calendar WHERE price IS NOT NULL
),
d AS (
    SELECT listing_id, date, min(price) AS price FROM p
    GROUP BY listing_id, date HAVING min(price) = max(price)
),
l AS (
    SELECT listing_id, date, price,
           lag(date) OVER (PARTITION BY listing_id ORDER BY date) AS previous_date,
           lag(price) OVER (PARTITION BY listing_id ORDER BY date) AS previous_price
    FROM d
)
SELECT listing_id, date, previous_date, previous_price, price
FROM l WHERE previous_date IS NOT NULL AND price <> previous_price
