WITH pos AS (
    SELECT DISTINCT label, message FROM etl_long WHERE value = 1 AND message IS NOT NULL
),
t AS (
    SELECT DISTINCT message,
           unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT DISTINCT message FROM pos)
),
d AS (SELECT p.label, t.term, count(*) AS docs FROM pos p JOIN t USING (message) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY docs DESC, term) AS rank FROM d)
SELECT label, CAST(rank AS INTEGER) AS rank, term, docs FROM r WHERE rank <= 10
