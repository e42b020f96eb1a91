SELECT date, property_type, avg(price) AS mean_price
FROM priced WHERE property_type IS NOT NULL GROUP BY date, property_type
