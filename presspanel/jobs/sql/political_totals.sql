SELECT pol, CAST(coalesce(sum(subsec_n), 0) AS BIGINT) AS n_pol FROM section_review GROUP BY pol
