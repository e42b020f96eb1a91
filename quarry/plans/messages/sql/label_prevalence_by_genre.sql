SELECT genre, label, count(value) AS labelled,
       count(*) FILTER (WHERE value = 1) AS positives,
       CASE WHEN count(value) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE value = 1) / count(value) END AS share
FROM etl_long WHERE genre IS NOT NULL GROUP BY genre, label
