WITH l AS ({repaired}), p AS ({conflicts})
SELECT p.v1, p.v2, a.code, a.label AS label1, b.label AS label2
FROM p JOIN l a ON a.name = p.v1 JOIN l b ON b.name = p.v2 AND b.code = a.code
WHERE a.code >= 0 AND a.label <> b.label
