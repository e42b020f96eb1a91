SELECT date, property_type, count(DISTINCT listing_id) AS listings
FROM priced WHERE property_type IS NOT NULL GROUP BY date, property_type
