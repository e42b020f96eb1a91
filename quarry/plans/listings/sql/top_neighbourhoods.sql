WITH per AS (
    SELECT neighbourhood_cleansed, count(*) AS listings, avg(booked_ratio) AS mean_ratio
    FROM popularity WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
)
SELECT neighbourhood_cleansed, 100 * mean_ratio AS average_booked_pct, listings,
       100.0 * listings / (SELECT sum(listings) FROM per) AS pct_of_listings
FROM per WHERE mean_ratio IS NOT NULL
ORDER BY mean_ratio DESC, neighbourhood_cleansed LIMIT 10
