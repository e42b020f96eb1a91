SELECT year, month, cancellation_policy, count(DISTINCT listing_id) AS listings
FROM priced WHERE year IS NOT NULL AND month IS NOT NULL AND cancellation_policy IS NOT NULL
GROUP BY year, month, cancellation_policy
