SELECT cancellation_policy, count(DISTINCT listing_id) AS listings
FROM priced WHERE cancellation_policy IS NOT NULL GROUP BY cancellation_policy
