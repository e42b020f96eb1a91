WITH obs AS (
    SELECT price AS y, CAST(accommodates AS DOUBLE) AS x1, bedrooms AS x2 FROM priced
    WHERE price IS NOT NULL AND accommodates IS NOT NULL AND bedrooms IS NOT NULL
),
m AS (
    SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
           var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
           covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy
    FROM obs
),
b AS (
    SELECT *, (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS b1,
              (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS b2
    FROM m
)
SELECT 'accommodates' AS term, b1 AS coef, n, (b1 * s1y + b2 * s2y) / syy AS r2 FROM b
UNION ALL
SELECT 'bedrooms', b2, n, (b1 * s1y + b2 * s2y) / syy FROM b
UNION ALL
SELECT 'const', my - b1 * m1 - b2 * m2, n, (b1 * s1y + b2 * s2y) / syy FROM b
