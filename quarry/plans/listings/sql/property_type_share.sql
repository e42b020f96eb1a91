WITH per AS (
    SELECT property_type, count(DISTINCT listing_id) AS listings
    FROM priced WHERE property_type IS NOT NULL GROUP BY property_type
)
SELECT property_type, listings, 100.0 * listings / (SELECT sum(listings) FROM per) AS listing_pct
FROM per ORDER BY listings DESC, property_type
