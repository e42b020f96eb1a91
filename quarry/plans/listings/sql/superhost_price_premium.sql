WITH p AS (
    SELECT * FROM priced WHERE neighbourhood_cleansed IS NOT NULL AND property_type IS NOT NULL
        AND room_type IS NOT NULL AND accommodates IS NOT NULL
),
regular AS (
    SELECT neighbourhood_cleansed, property_type, room_type, accommodates, date,
           avg(price) AS regular_price
    FROM p WHERE host_is_superhost = 'regular' GROUP BY ALL
),
m AS (
    SELECT p.*, regular_price,
           hash(neighbourhood_cleansed, property_type, room_type, accommodates, date) AS g
    FROM p JOIN regular USING (neighbourhood_cleansed, property_type, room_type, accommodates, date)
    WHERE host_is_superhost = 'superhost'
)
SELECT year, month, count(DISTINCT g) AS matched_groups, count(*) AS superhost_rows,
       avg(price) AS superhost_price, avg(regular_price) AS regular_price,
       CASE WHEN avg(regular_price) <> 0
            THEN 100 * (avg(price) / avg(regular_price) - 1) END AS premium_pct
FROM m GROUP BY year, month
