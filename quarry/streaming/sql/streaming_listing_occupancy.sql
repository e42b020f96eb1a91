SELECT listing_id,
       count(*) FILTER (WHERE available = 'f') AS booked,
       count(*) FILTER (WHERE available = 't') AS free,
       CASE WHEN count(*) FILTER (WHERE available IN ('f', 't')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE available = 'f')
                 / count(*) FILTER (WHERE available IN ('f', 't')) END AS booked_ratio
FROM calendar GROUP BY listing_id
