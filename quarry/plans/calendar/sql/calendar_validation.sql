WITH span AS (SELECT max(date) AS last_day FROM calendar),
ids AS (SELECT DISTINCT id FROM listings WHERE id IS NOT NULL),
g AS (
    SELECT listing_id, date, available, price, count(*) AS n
    FROM calendar GROUP BY listing_id, date, available, price
),
conflict AS (SELECT listing_id, date FROM g GROUP BY listing_id, date HAVING count(*) > 1)
SELECT 'unknown_listing' AS "check",
       (SELECT count(*) FROM calendar c
        WHERE c.listing_id IS NULL OR c.listing_id NOT IN (SELECT id FROM ids)) AS rows
UNION ALL SELECT 'outside_span',
       (SELECT count(*) FROM calendar, span WHERE date < last_day - 364 OR date > last_day)
UNION ALL SELECT 'bad_available',
       (SELECT count(*) FROM calendar WHERE available IS NULL OR available NOT IN ('t', 'f'))
UNION ALL SELECT 'bad_price',
       (SELECT count(*) FROM calendar WHERE price IS NOT NULL
        AND NOT regexp_full_match(price, '\$[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}'))
UNION ALL SELECT 'booked_with_price',
       (SELECT count(*) FROM calendar WHERE available = 'f' AND price IS NOT NULL)
UNION ALL SELECT 'free_without_price',
       (SELECT count(*) FROM calendar WHERE available = 't' AND price IS NULL)
UNION ALL SELECT 'repeated_row', (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g)
UNION ALL SELECT 'conflicting_day',
       (SELECT count(*) FROM calendar c JOIN conflict f
        ON c.listing_id = f.listing_id AND c.date = f.date)
