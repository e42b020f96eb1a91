WITH p AS (SELECT DISTINCT id, message FROM messages WHERE message IS NOT NULL),
pieces AS (
    SELECT id, message,
           list_filter(string_split(regexp_replace(message, '[^a-zA-Z0-9]', ' ', 'g'), ' '),
                       lambda x: x <> '') AS pieces
    FROM p
),
u AS (
    SELECT id, message, unnest(pieces) AS tok, unnest(range(1, len(pieces) + 1)) AS pos
    FROM pieces
),
kept AS (
    SELECT u.id, u.message, u.pos, lower(coalesce(lm.lemma, u.tok)) AS tok
    FROM u LEFT JOIN lemmas lm ON lm.form = u.tok
    WHERE u.tok NOT IN (SELECT word FROM stop_words)
),
agg AS (
    SELECT id, message, list(tok ORDER BY pos) AS tokens FROM kept GROUP BY id, message
)
SELECT p.id, p.message, coalesce(agg.tokens, []) AS tokens
FROM p LEFT JOIN agg ON p.id = agg.id AND p.message = agg.message
