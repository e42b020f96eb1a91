SELECT CAST(count(DISTINCT neighbourhood_cleansed)
            + max(CASE WHEN neighbourhood_cleansed IS NULL THEN 1 ELSE 0 END) AS BIGINT)
       AS neighbourhoods
FROM listings
