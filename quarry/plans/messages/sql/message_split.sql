SELECT id,
       CASE WHEN CAST(('0x' || substr(md5('message-split-15:' || CAST(id AS VARCHAR)), 1, 8))
                      AS BIGINT) % 4 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT id FROM messages WHERE id IS NOT NULL)
