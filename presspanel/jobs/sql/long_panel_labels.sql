WITH l AS ({repaired}), v AS ({cb_variables}),
s AS (SELECT l.*, v.stem FROM l JOIN v ON l.wave = v.wave AND l.name = v.name WHERE v.stem IS NOT NULL)
SELECT 'v' || stem AS column, code, arg_min(label, wave) AS label FROM s GROUP BY stem, code
