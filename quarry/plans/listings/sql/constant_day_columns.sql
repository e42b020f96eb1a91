WITH j AS (
    SELECT COLUMNS(c.*) AS 'calendar__\0', COLUMNS(l.*) AS 'listings__\0'
    FROM calendar c LEFT JOIN listings l ON c.listing_id = l.id
),
x AS (SELECT COLUMNS(*)::VARCHAR FROM j),
cells AS (FROM x UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*)))),
per AS (
    SELECT name, count(*) AS rows, count(nullif(v, 'N/A')) AS present,
           min(nullif(v, 'N/A')) = max(nullif(v, 'N/A')) AS same
    FROM cells GROUP BY name
)
SELECT split_part(name, '__', 1) AS source_table,
       substr(name, length(split_part(name, '__', 1)) + 3) AS column_name
FROM per
WHERE rows > 0 AND (present = 0 OR (present = rows AND same))
