WITH c AS ({cells}),
given AS (SELECT wave, variable, v AS code, count(*) AS n FROM c GROUP BY ALL),
labels AS (
    SELECT CAST(wave AS INTEGER) AS wave, name AS variable, CAST(code AS DOUBLE) AS code, label FROM ({repaired})
    WHERE (CAST(wave AS INTEGER), name) IN (SELECT (wave, variable) FROM c)
),
f AS (
    SELECT coalesce(g.wave, l.wave) AS wave, coalesce(g.variable, l.variable) AS variable,
           coalesce(g.code, l.code) AS code, l.label, coalesce(g.n, 0) AS n
    FROM given g FULL JOIN labels l ON g.wave = l.wave AND g.variable = l.variable AND g.code = l.code
)
SELECT wave, variable, code, label, n, CASE WHEN code >= 0 THEN
       n / nullif(sum(n) FILTER (WHERE code >= 0) OVER (PARTITION BY wave, variable), 0) END AS share
FROM f
