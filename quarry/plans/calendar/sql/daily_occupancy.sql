SELECT date,
       count(*) FILTER (WHERE available = 'f') AS booked_rows,
       count(*) FILTER (WHERE available = 't') AS free_rows,
       CASE WHEN count(*) FILTER (WHERE available IN ('f', 't')) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE available = 'f')
                 / count(*) FILTER (WHERE available IN ('f', 't')) END AS pct_booked,
       count(DISTINCT listing_id) AS listings
FROM calendar GROUP BY date
