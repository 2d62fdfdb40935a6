WITH t AS ({texts}),
w AS (SELECT file_name, art_no, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS term FROM t),
c AS (SELECT file_name, art_no, term, count(*) AS n FROM w GROUP BY ALL)
SELECT file_name, art_no, term, n,
       n / sum(n) OVER (PARTITION BY file_name, art_no)
       * ln((SELECT count(*) FROM (SELECT DISTINCT file_name, art_no FROM c)) / count(*) OVER (PARTITION BY term)) AS tf_idf
FROM c
