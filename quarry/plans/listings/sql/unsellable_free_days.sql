WITH d AS (
    SELECT listing_id, date, bool_or(coalesce(available = 'f', false)) AS booked,
           bool_or(coalesce(available = 't', false)) AS free,
           avg(CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) AS price
    FROM calendar GROUP BY listing_id, date
),
f AS (
    SELECT *, CAST(date AS DATE) - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date)
                                        AS INTEGER) AS run
    FROM d WHERE free AND NOT booked
),
runs AS (
    SELECT listing_id, CAST(min(date) AS DATE) AS first, CAST(max(date) AS DATE) AS last,
           count(*) AS days, coalesce(sum(price), 0) AS value
    FROM f GROUP BY listing_id, run
),
gaps AS (
    SELECT r.* FROM runs r
    JOIN d a ON a.listing_id = r.listing_id AND a.booked AND a.date = r.first - 1
    JOIN d b ON b.listing_id = r.listing_id AND b.booked AND b.date = r.last + 1
)
SELECT l.id, CAST(coalesce(sum(days), 0) AS BIGINT) AS gap_days,
       CAST(coalesce(sum(days) FILTER (WHERE days < minimum_nights), 0) AS BIGINT)
           AS unsellable_days,
       CAST(coalesce(sum(value) FILTER (WHERE days < minimum_nights), 0) AS DOUBLE) AS lost_value
FROM listings l LEFT JOIN gaps g ON l.id = g.listing_id
WHERE l.id IN (SELECT listing_id FROM calendar)
GROUP BY l.id
