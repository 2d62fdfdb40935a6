WITH p AS ({conflicts})
SELECT DISTINCT regexp_replace(n, '^kp[0-9]+_', '') AS stem FROM (SELECT v1 AS n FROM p UNION ALL SELECT v2 FROM p)
