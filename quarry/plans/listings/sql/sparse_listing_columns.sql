WITH x AS (SELECT COLUMNS(*)::VARCHAR FROM listings),
cells AS (FROM x UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
per AS (
    SELECT column_name, 100.0 * count(*) FILTER (WHERE v IS NULL OR v = 'N/A') / count(*) AS missing_pct
    FROM cells GROUP BY column_name
)
SELECT column_name, missing_pct FROM per WHERE missing_pct > 50
