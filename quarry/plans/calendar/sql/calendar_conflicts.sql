WITH s AS (
    SELECT listing_id, date, available, price, count(*) AS n
    FROM calendar GROUP BY listing_id, date, available, price
)
SELECT listing_id, date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS states,
       CAST(sum(CASE WHEN available = 'f' THEN n ELSE 0 END) AS BIGINT) AS booked_rows
FROM s GROUP BY listing_id, date HAVING count(*) > 1
