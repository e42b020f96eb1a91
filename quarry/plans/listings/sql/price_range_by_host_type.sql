SELECT host_is_superhost, avg(price) AS mean_price, min(price) AS min_price,
       max(price) AS max_price
FROM priced WHERE host_is_superhost IS NOT NULL GROUP BY host_is_superhost
