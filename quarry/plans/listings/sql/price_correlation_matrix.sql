WITH v AS (
    SELECT row_number() OVER () AS rid,
           CAST(listing_id AS DOUBLE) AS listing_id, CAST(id AS DOUBLE) AS id, price,
           host_response_rate, CAST(accommodates AS DOUBLE) AS accommodates, bedrooms,
           weekly_price, cleaning_fee, extra_people, CAST(minimum_nights AS DOUBLE) AS minimum_nights,
           review_scores_rating, CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month
    FROM priced
),
cells AS (
    FROM v UNPIVOT INCLUDE NULLS (value FOR var IN (listing_id, id, price, host_response_rate,
        accommodates, bedrooms, weekly_price, cleaning_fee, extra_people, minimum_nights,
        review_scores_rating, year, month))
),
names AS (
    SELECT * FROM (VALUES (1, 'listing_id'), (2, 'id'), (3, 'price'), (4, 'host_response_rate'),
        (5, 'accommodates'), (6, 'bedrooms'), (7, 'weekly_price'), (8, 'cleaning_fee'),
        (9, 'extra_people'), (10, 'minimum_nights'), (11, 'review_scores_rating'), (12, 'year'),
        (13, 'month')) t(pos, var)
),
pairs AS (SELECT a.var AS var_1, b.var AS var_2 FROM names a JOIN names b ON a.pos > b.pos),
obs AS (
    SELECT p.var_1, p.var_2, y.value AS y, x.value AS x
    FROM pairs p
    JOIN cells y ON y.var = p.var_1
    JOIN cells x ON x.var = p.var_2 AND x.rid = y.rid
    WHERE y.value IS NOT NULL AND x.value IS NOT NULL
),
r AS (
    SELECT var_1, var_2,
           CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
                ELSE greatest(-1.0, least(1.0, corr(y, x))) END AS r
    FROM obs GROUP BY var_1, var_2
)
SELECT p.var_1, p.var_2, r.r FROM pairs p LEFT JOIN r USING (var_1, var_2)
