-- Full join of the waves on lfdn only; kpx_2280 is the value of the earliest
-- wave that records it for the respondent.
WITH u AS (
    SELECT lfdn, kpx_2280, 16 AS w FROM panel_wave16 UNION ALL SELECT lfdn, kpx_2280, 17 FROM panel_wave17
    UNION ALL SELECT lfdn, kpx_2280, 18 FROM panel_wave18 UNION ALL SELECT lfdn, kpx_2280, 19 FROM panel_wave19
    UNION ALL SELECT lfdn, kpx_2280, 20 FROM panel_wave20
),
k AS (SELECT lfdn, arg_min(kpx_2280, w) FILTER (WHERE kpx_2280 IS NOT NULL) AS kpx_2280 FROM u GROUP BY lfdn)
SELECT k.lfdn, k.kpx_2280, COLUMNS('^kp(16|17|18|19|20)_')
FROM k
LEFT JOIN panel_wave16 a ON a.lfdn = k.lfdn
LEFT JOIN panel_wave17 b ON b.lfdn = k.lfdn
LEFT JOIN panel_wave18 c ON c.lfdn = k.lfdn
LEFT JOIN panel_wave19 d ON d.lfdn = k.lfdn
LEFT JOIN panel_wave20 e ON e.lfdn = k.lfdn
