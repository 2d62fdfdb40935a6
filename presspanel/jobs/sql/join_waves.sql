-- Natural full join of the waves on (lfdn, kpx_2280), null matching null:
-- every distinct key pair, with each wave's items where that wave has the pair.
WITH k AS (
    SELECT lfdn, kpx_2280 FROM panel_wave16 UNION SELECT lfdn, kpx_2280 FROM panel_wave17
    UNION SELECT lfdn, kpx_2280 FROM panel_wave18 UNION SELECT lfdn, kpx_2280 FROM panel_wave19
    UNION SELECT lfdn, kpx_2280 FROM panel_wave20
)
SELECT k.lfdn, k.kpx_2280, COLUMNS('^kp(16|17|18|19|20)_')
FROM k
LEFT JOIN panel_wave16 a ON a.lfdn = k.lfdn AND a.kpx_2280 IS NOT DISTINCT FROM k.kpx_2280
LEFT JOIN panel_wave17 b ON b.lfdn = k.lfdn AND b.kpx_2280 IS NOT DISTINCT FROM k.kpx_2280
LEFT JOIN panel_wave18 c ON c.lfdn = k.lfdn AND c.kpx_2280 IS NOT DISTINCT FROM k.kpx_2280
LEFT JOIN panel_wave19 d ON d.lfdn = k.lfdn AND d.kpx_2280 IS NOT DISTINCT FROM k.kpx_2280
LEFT JOIN panel_wave20 e ON e.lfdn = k.lfdn AND e.kpx_2280 IS NOT DISTINCT FROM k.kpx_2280
