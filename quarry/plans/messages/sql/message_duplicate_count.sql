WITH g AS (
    SELECT id, message, original, genre, categories, count(*) AS n
    FROM joined GROUP BY id, message, original, genre, categories
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM g
