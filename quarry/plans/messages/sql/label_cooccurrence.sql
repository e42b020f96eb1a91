SELECT a.label AS label_a, b.label AS label_b, count(*) AS rows
FROM etl_long a JOIN etl_long b ON a.rid = b.rid AND a.position < b.position
WHERE a.value = 1 AND b.value = 1
GROUP BY a.label, b.label
