SELECT neighbourhood_cleansed, year, month,
       count(*) FILTER (WHERE available = 'booked') AS booked_rows,
       count(*) FILTER (WHERE available = 'free') AS free_rows,
       CASE WHEN count(*) FILTER (WHERE available IN ('booked', 'free')) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE available = 'booked')
                 / count(*) FILTER (WHERE available IN ('booked', 'free')) END AS pct_booked,
       avg(price) AS mean_price
FROM days WHERE neighbourhood_cleansed IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY neighbourhood_cleansed, year, month
