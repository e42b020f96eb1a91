WITH monthly AS (
    SELECT listing_id, year, month, avg(price) AS price FROM priced
    GROUP BY listing_id, year, month HAVING avg(price) > 0
),
months AS (
    SELECT year, month, row_number() OVER (ORDER BY year, month) AS n
    FROM (SELECT DISTINCT year, month FROM monthly)
),
numbered AS (SELECT * FROM monthly JOIN months USING (year, month)),
steps AS (
    SELECT b.n, count(*) AS matched, avg(ln(b.price / a.price)) AS step
    FROM numbered a JOIN numbered b ON a.listing_id = b.listing_id AND a.n + 1 = b.n GROUP BY b.n
)
SELECT year, month, coalesce(matched, 0) AS matched_listings, exp(step) AS change_factor,
       CASE WHEN count(step) OVER o = n - 1
            THEN 100 * exp(coalesce(sum(step) OVER o, 0)) END AS price_index
FROM months LEFT JOIN steps USING (n)
WINDOW o AS (ORDER BY n)
