WITH l AS ({repaired}), p AS ({conflicts}),
a AS (SELECT p.v1, p.v2, l.code, l.label FROM p JOIN l ON l.name = p.v1),
b AS (SELECT p.v1, p.v2, l.code, l.label FROM p JOIN l ON l.name = p.v2)
SELECT coalesce(a.v1, b.v1) AS v1, coalesce(a.v2, b.v2) AS v2, coalesce(a.code, b.code) AS code,
       a.label AS label1, b.label AS label2
FROM a FULL JOIN b ON a.v1 = b.v1 AND a.v2 = b.v2 AND a.code = b.code
