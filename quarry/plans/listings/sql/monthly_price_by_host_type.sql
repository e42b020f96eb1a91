SELECT year, month, host_is_superhost, avg(price) AS mean_price
FROM priced WHERE year IS NOT NULL AND month IS NOT NULL AND host_is_superhost IS NOT NULL
GROUP BY year, month, host_is_superhost
