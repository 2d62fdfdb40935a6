SELECT wave, variable, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE v > 0) AS BIGINT) AS n_positive
FROM ({cells}) GROUP BY ALL
