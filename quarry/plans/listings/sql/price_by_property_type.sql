SELECT year, month, property_type, avg(price) AS mean_price
FROM priced WHERE year IS NOT NULL AND month IS NOT NULL AND property_type IS NOT NULL
GROUP BY year, month, property_type
