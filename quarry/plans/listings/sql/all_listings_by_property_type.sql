SELECT property_type, count(DISTINCT id) AS listings
FROM listings WHERE property_type IS NOT NULL GROUP BY property_type
ORDER BY listings, property_type
