WITH per AS (
    SELECT host_is_superhost, count(DISTINCT id) AS listings
    FROM priced WHERE host_is_superhost IS NOT NULL GROUP BY host_is_superhost
)
SELECT host_is_superhost, listings,
       round_even(100.0 * listings / (SELECT sum(listings) FROM per), 2) AS listing_pct
FROM per
