WITH v AS (
    SELECT host_is_superhost AS g, price AS v FROM priced
    WHERE host_is_superhost IN ('superhost', 'regular') AND price IS NOT NULL
),
s AS (
    SELECT g, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v GROUP BY g
),
h AS (
    SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s WHERE n >= 2 AND sd > 0
),
grid AS (
    SELECT g, n, h, CAST(i AS INTEGER) AS point_index,
           lo - 3 * h + i * ((hi - lo + 6 * h) / 199) AS x
    FROM h, range(200) t(i)
),
w AS (SELECT g, v, count(*) AS w FROM v GROUP BY g, v)
SELECT grid.g AS host_is_superhost, point_index, x,
       sum(w * exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN w ON grid.g = w.g
GROUP BY grid.g, point_index, x, n, h
