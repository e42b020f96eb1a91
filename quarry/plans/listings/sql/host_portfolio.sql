SELECT host_id, count(*) AS listings,
       count(*) FILTER (WHERE host_is_superhost = 't') AS superhost_listings,
       count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
       avg(booked_ratio) AS mean_booked_ratio
FROM popularity WHERE host_id IS NOT NULL GROUP BY host_id
