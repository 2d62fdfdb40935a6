SELECT key, CAST(count(*) AS BIGINT) AS n_articles, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null
FROM ({metadata}) GROUP BY key
