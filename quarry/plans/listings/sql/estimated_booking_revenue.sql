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
)
SELECT listing_id, CAST(sum(booked_rows) AS BIGINT) AS booked_rows,
       CASE WHEN sum(booked_rows) = 0 THEN 0.0 ELSE sum(booked_rows * price) END AS estimated_revenue
FROM valued GROUP BY listing_id
