WITH seasons AS (
    SELECT listing_id, max(price) - min(price) AS seasonal_range
    FROM (SELECT listing_id, month, avg(price) AS price FROM priced GROUP BY listing_id, month)
    GROUP BY listing_id
),
slopes AS (
    SELECT listing_id, CASE WHEN count(DISTINCT date) > 1
               THEN regr_slope(price, date_diff('day', DATE '2000-01-01', CAST(date AS DATE))) END
               AS slope
    FROM priced GROUP BY listing_id
)
SELECT listing_id, slope, seasonal_range FROM slopes JOIN seasons USING (listing_id)
