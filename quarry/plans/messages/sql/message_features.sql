WITH n AS (SELECT count(*) AS n FROM docs),
f AS (SELECT term, count(*) AS df FROM term_counts GROUP BY term),
raw AS (
    SELECT c.message, c.term, c.count * (ln((1.0 + n.n) / (1.0 + f.df)) + 1) AS raw
    FROM term_counts c JOIN f USING (term), n
)
SELECT message, term AS feature, raw / sqrt(sum(raw * raw) OVER (PARTITION BY message)) AS value
FROM raw
UNION ALL
SELECT message, CAST(NULL AS VARCHAR) AS feature,
       CAST(len(regexp_extract_all(message, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]')) AS DOUBLE) AS value
FROM docs
