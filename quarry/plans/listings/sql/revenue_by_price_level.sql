WITH d AS (
    SELECT listing_id, date, count(*) FILTER (WHERE available = 'f') AS booked_rows,
           avg(CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) AS price
    FROM calendar GROUP BY listing_id, date
),
shown AS (SELECT listing_id, date, price FROM d WHERE price IS NOT NULL),
valued AS (
    SELECT d.listing_id, d.booked_rows, coalesce(earlier.price, later.price) AS price
    FROM d
    ASOF LEFT JOIN shown earlier ON d.listing_id = earlier.listing_id AND d.date >= earlier.date
    ASOF LEFT JOIN shown later ON d.listing_id = later.listing_id AND d.date < later.date
),
revenue AS (
    SELECT listing_id, CAST(sum(booked_rows) AS BIGINT) AS booked_rows,
           CASE WHEN sum(booked_rows) = 0 THEN 0.0 ELSE sum(booked_rows * price) END AS estimated_revenue
    FROM valued GROUP BY listing_id
),
rated AS (
    SELECT neighbourhood_cleansed, room_type, accommodates, booked_ratio,
           CAST(round(price * 100) AS BIGINT) AS cents, estimated_revenue / (booked + free) AS daily
    FROM popularity JOIN revenue ON id = listing_id
    WHERE price > 0 AND booked_ratio IS NOT NULL AND estimated_revenue IS NOT NULL
),
grouped AS (
    SELECT *, count(*) OVER g AS alike, CAST(round(2 * median(cents) OVER g) AS BIGINT) AS twice
    FROM rated
    WINDOW g AS (PARTITION BY neighbourhood_cleansed, room_type, accommodates)
)
SELECT CAST(10 * cents // twice * 20 AS INTEGER) AS price_level, count(*) AS listings,
       avg(booked_ratio) AS mean_booked_ratio, avg(daily * 200 / twice) AS mean_yield
FROM grouped WHERE alike > 1 GROUP BY 1
