WITH t AS (
    SELECT message, regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}') AS w FROM docs
),
g AS (
    SELECT message, unnest(w) AS term, 1 AS n FROM t
    UNION ALL
    SELECT message,
           unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term,
           2 AS n
    FROM t WHERE len(w) >= 2
)
SELECT message, term, CAST(n AS INTEGER) AS n, count(*) AS count FROM g GROUP BY message, term, n
