SELECT host_is_superhost, count(price) AS count, avg(price) AS mean, stddev_samp(price) AS std,
       min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM priced WHERE host_is_superhost IN ('superhost', 'regular') AND price IS NOT NULL
GROUP BY host_is_superhost
