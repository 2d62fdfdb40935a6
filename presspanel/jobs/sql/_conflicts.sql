WITH l AS ({repaired}),
v AS ({cb_variables}),
s AS (SELECT l.*, v.stem FROM l JOIN v ON l.wave = v.wave AND l.name = v.name WHERE v.stem IS NOT NULL),
f AS (SELECT stem, code, arg_min(name, (wave, name)) AS v1, arg_min(label, (wave, name)) AS label1 FROM s GROUP BY stem, code)
SELECT DISTINCT f.v1, s.name AS v2 FROM s JOIN f ON s.stem = f.stem AND s.code = f.code
WHERE f.v1 <> s.name AND f.label1 <> s.label
