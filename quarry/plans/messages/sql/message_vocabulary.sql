WITH f AS (
    SELECT term, CAST(sum(count) AS BIGINT) AS total_count, count(*) AS doc_freq
    FROM term_counts GROUP BY term
),
r AS (SELECT *, row_number() OVER (ORDER BY total_count DESC, term) AS rank FROM f)
SELECT term, CAST(rank AS INTEGER) AS rank, total_count, doc_freq FROM r WHERE rank <= 10000
