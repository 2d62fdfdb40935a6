WITH p AS (
    SELECT DISTINCT lfdn, 16 AS wave FROM panel_wave16
    UNION SELECT DISTINCT lfdn, 17 FROM panel_wave17
    UNION SELECT DISTINCT lfdn, 18 FROM panel_wave18
    UNION SELECT DISTINCT lfdn, 19 FROM panel_wave19
    UNION SELECT DISTINCT lfdn, 20 FROM panel_wave20
),
c AS (
    SELECT p.wave, p.lfdn,
           EXISTS (SELECT 1 FROM p q WHERE q.lfdn = p.lfdn AND q.wave < p.wave) AS earlier,
           EXISTS (SELECT 1 FROM p q WHERE q.lfdn = p.lfdn AND q.wave = p.wave - 1) AS prev
    FROM p
)
SELECT wave, CAST(count(*) AS BIGINT) AS n_respondents,
       CAST(count(*) FILTER (WHERE NOT earlier) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE prev) AS BIGINT) AS n_retained,
       CAST(count(*) FILTER (WHERE earlier AND NOT prev) AS BIGINT) AS n_returning
FROM c GROUP BY wave
