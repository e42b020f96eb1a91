WITH x AS (SELECT COLUMNS(*)::VARCHAR FROM calendar),
cells AS (FROM x UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
per AS (
    SELECT column_name, 100.0 * count(*) FILTER (WHERE v IS NULL OR v = 'N/A') / count(*) AS missing_pct
    FROM cells GROUP BY column_name
),
pos AS (
    SELECT column_name, CAST(ordinal_position AS INTEGER) AS position
    FROM information_schema.columns WHERE table_name = 'calendar'
)
SELECT position, column_name, missing_pct FROM pos JOIN per USING (column_name)
