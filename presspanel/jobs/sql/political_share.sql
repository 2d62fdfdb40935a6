WITH t AS (SELECT pol, CAST(coalesce(sum(subsec_n), 0) AS BIGINT) AS n_pol FROM section_review GROUP BY pol)
SELECT pol, n_pol, n_pol / sum(n_pol) OVER () AS p FROM t
