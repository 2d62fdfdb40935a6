WITH a AS ({articles})
SELECT publication, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT (title, text)) AS BIGINT) AS n_distinct
FROM a GROUP BY ALL
