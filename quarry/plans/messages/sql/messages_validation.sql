WITH names AS (
    SELECT string_agg(regexp_escape(left(item, length(item) - 2)) || '-[01]', ';' ORDER BY n) AS proper
    FROM (SELECT unnest(string_split(c, ';')) AS item, generate_subscripts(string_split(c, ';'), 1) AS n
          FROM (SELECT min_by(categories, id) AS c FROM categories WHERE categories IS NOT NULL))
),
messages_by_id AS (
    SELECT id, count(DISTINCT {'a': message, 'b': original, 'c': genre}) > 1 AS conflict
    FROM messages GROUP BY id
),
labels_by_id AS (
    SELECT id, count(DISTINCT {'a': categories}) > 1 AS conflict FROM categories GROUP BY id
)
SELECT 'unlabelled_message' AS "check", count(*) AS rows FROM messages
WHERE id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
UNION ALL SELECT 'empty_message', count(*) FROM messages
WHERE message IS NULL OR NOT regexp_matches(message, '[\p{L}\p{Nd}]')
UNION ALL SELECT 'conflicting_message', count(*) FROM messages JOIN messages_by_id USING (id) WHERE conflict
UNION ALL SELECT 'unknown_message', count(*) FROM categories
WHERE id NOT IN (SELECT id FROM messages WHERE id IS NOT NULL)
UNION ALL SELECT 'conflicting_labels', count(*) FROM categories JOIN labels_by_id USING (id) WHERE conflict
UNION ALL SELECT 'bad_labels', count(*) FROM categories, names
WHERE categories IS NULL OR NOT regexp_full_match(categories, proper)
