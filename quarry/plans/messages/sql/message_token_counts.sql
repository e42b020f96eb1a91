SELECT id, message,
       CAST(len(regexp_extract_all(message, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]')) AS BIGINT) AS n_tokens
FROM (SELECT DISTINCT id, message FROM messages WHERE message IS NOT NULL)
