WITH n AS (SELECT DISTINCT name FROM survey_variables)
SELECT name,
       CASE WHEN regexp_matches(name, '^kp[0-9]+_.+$') THEN regexp_extract(name, '^kp([0-9]+)_', 1) END AS wave,
       CASE WHEN regexp_matches(name, '^kp[0-9]+_.+$') THEN regexp_extract(name, '^kp[0-9]+_(.+)$', 1) END AS stem,
       CASE WHEN regexp_matches(name, '^kp[0-9]+_.+$') THEN nullif(regexp_extract(name, '([a-z][0-9]*)$', 1), '') END AS person
FROM n
