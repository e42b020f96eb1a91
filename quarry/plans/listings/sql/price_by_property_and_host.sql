SELECT month, year, property_type, host_is_superhost, avg(price) AS mean_price
FROM priced
WHERE property_type IN ('House', 'Apartment') AND host_is_superhost IS NOT NULL
  AND month IS NOT NULL AND year IS NOT NULL
GROUP BY month, year, property_type, host_is_superhost
