SELECT accommodates, count(DISTINCT listing_id) AS listings, avg(price) AS mean_price
FROM priced WHERE accommodates IS NOT NULL GROUP BY accommodates
