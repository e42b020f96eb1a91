WITH offered AS (
    SELECT id, price, booked_ratio, list_distinct(list_filter(list_transform(
               regexp_extract_all(amenities[2:-2], '"[^"]*"|[^,"]+'),
               lambda x: trim(trim(trim(x), '"'))), lambda x: x <> '')) AS items
    FROM popularity WHERE amenities IS NOT NULL
),
names AS (SELECT DISTINCT unnest(items) AS amenity FROM offered)
SELECT amenity, count(*) FILTER (WHERE has) AS listings,
       avg(price) FILTER (WHERE has) AS price_with, avg(price) FILTER (WHERE NOT has) AS price_without,
       avg(booked_ratio) FILTER (WHERE has) AS booked_ratio_with,
       avg(booked_ratio) FILTER (WHERE NOT has) AS booked_ratio_without
FROM (SELECT amenity, price, booked_ratio, list_contains(items, amenity) AS has FROM names, offered)
GROUP BY amenity
