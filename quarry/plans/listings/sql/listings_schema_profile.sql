WITH x AS (SELECT COLUMNS(*)::VARCHAR FROM listings),
cells AS (FROM x UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
per AS (SELECT column_name, count(v) AS non_null FROM cells GROUP BY column_name),
pos AS (
    SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = 'listings'
)
SELECT position, column_name, data_type, non_null FROM pos JOIN per USING (column_name)
