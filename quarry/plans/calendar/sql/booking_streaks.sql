WITH b AS (SELECT DISTINCT listing_id, date FROM calendar WHERE available = 'f'),
r AS (
    SELECT listing_id, date,
           date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS grp
    FROM b
)
SELECT listing_id, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days
FROM r GROUP BY listing_id, grp
