WITH complete AS (
    SELECT rid FROM etl_long GROUP BY rid
    HAVING count(*) FILTER (WHERE value IS NULL) = 0 AND max(message) IS NOT NULL
),
cells AS (
    SELECT e.label, least(e.value, 1) AS v,
           CASE WHEN CAST(('0x' || substr(md5('message-split-15:' || CAST(e.id AS VARCHAR)), 1, 8))
                          AS BIGINT) % 4 = 0 THEN 'test' ELSE 'train' END AS split
    FROM etl_long e JOIN complete USING (rid)
),
per AS (
    SELECT label,
           count(*) FILTER (WHERE split = 'train') AS train_rows,
           count(*) FILTER (WHERE split = 'train' AND v = 1) AS train_ones,
           count(*) FILTER (WHERE split = 'test') AS test_rows,
           count(*) FILTER (WHERE split = 'test' AND v = 1) AS test_ones
    FROM cells GROUP BY label
)
SELECT label, CASE WHEN 2 * train_ones > train_rows THEN 1 ELSE 0 END AS majority,
       train_rows, test_rows,
       CASE WHEN test_rows = 0 THEN NULL
            WHEN 2 * train_ones > train_rows THEN test_ones / test_rows
            ELSE (test_rows - test_ones) / test_rows END AS accuracy
FROM per
