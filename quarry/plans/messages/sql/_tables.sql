-- Shared definitions: the message join, the label names and the stored table in long form.
WITH joined AS (
    SELECT coalesce(m.id, c.id) AS id, m.message, m.original, m.genre, c.categories
    FROM messages m FULL OUTER JOIN categories c ON m.id = c.id
),
first_string AS (
    SELECT categories AS packed FROM categories
    WHERE categories IS NOT NULL AND id IS NOT NULL ORDER BY id LIMIT 1
),
label_names AS (
    SELECT CAST(position AS INTEGER) AS position, left(item, length(item) - 2) AS label
    FROM (SELECT unnest(string_split(packed, ';')) AS item,
                 unnest(range(1, len(string_split(packed, ';')) + 1)) AS position
          FROM first_string)
),
etl_rows AS (
    SELECT row_number() OVER () AS rid, *
    FROM (SELECT DISTINCT id, message, original, genre, categories FROM joined)
),
etl_long AS (
    SELECT r.rid, r.id, r.message, r.genre, n.position, n.label,
           TRY_CAST(nullif(regexp_extract(r.categories,
                                          '(?:^|;)' || n.label || '-([^;])(?:;|$)', 1), '')
                    AS INTEGER) AS value
    FROM etl_rows r, label_names n
),
docs AS (SELECT DISTINCT message FROM messages WHERE message IS NOT NULL),
doc_terms AS (
    SELECT message, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS term
    FROM docs
),
term_counts AS (SELECT message, term, count(*) AS count FROM doc_terms GROUP BY message, term)
