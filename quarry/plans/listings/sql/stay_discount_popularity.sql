WITH stays AS (
    SELECT 'week' AS stay, weekly_price AS asked, 7 * price AS full_price, booked_ratio
    FROM popularity WHERE price > 0
    UNION ALL
    SELECT 'month', monthly_price, 30 * price, booked_ratio FROM popularity WHERE price > 0
),
s AS (SELECT * REPLACE (CAST(replace(replace(asked, '$', ''), ',', '') AS DOUBLE) AS asked) FROM stays)
SELECT stay, CASE WHEN asked IS NULL THEN 'no price'
                  WHEN round(asked * 100) < round(full_price * 100) THEN 'discount'
                  ELSE 'no discount' END AS offer,
       count(*) AS listings, avg(100 * (1 - asked / full_price)) AS mean_discount_pct,
       avg(booked_ratio) AS mean_booked_ratio
FROM s GROUP BY stay, offer
