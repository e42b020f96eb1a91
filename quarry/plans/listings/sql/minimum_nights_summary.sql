SELECT minimum_nights, avg(booked_ratio) AS mean_booked_ratio,
       count(DISTINCT booked_ratio) AS distinct_booked_ratios, avg(price) AS mean_price,
       count(DISTINCT price) AS distinct_prices
FROM popularity WHERE minimum_nights IS NOT NULL GROUP BY minimum_nights
ORDER BY mean_booked_ratio NULLS LAST, minimum_nights
