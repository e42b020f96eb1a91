WITH v AS (
    SELECT n.label,
           nullif(regexp_extract(c.categories, '(?:^|;)' || n.label || '-([^;])(?:;|$)', 1), '')
               AS v
    FROM categories c, label_names n
)
SELECT label,
       count(*) FILTER (WHERE v = '0') AS zeros,
       count(*) FILTER (WHERE v = '1') AS ones,
       count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN ('0', '1')) AS others,
       count(*) FILTER (WHERE v IS NULL) AS missing
FROM v GROUP BY label
