WITH t AS (
    SELECT publication, pol, CAST(coalesce(sum(subsec_n), 0) AS BIGINT) AS n_pol
    FROM section_review GROUP BY publication, pol
),
s AS (SELECT *, sum(n_pol) OVER (PARTITION BY publication) AS tot FROM t)
SELECT publication, pol, n_pol,
       CASE WHEN tot > 0 THEN round_even(CAST(n_pol AS DECIMAL(38, 10)) / CAST(tot AS DECIMAL(38, 10)), 2)::DOUBLE END AS p
FROM s
