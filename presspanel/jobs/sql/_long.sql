WITH u AS ({waves_long}),
k AS (SELECT DISTINCT lfdn, kpx_2280 FROM u),
g AS (SELECT k.lfdn, k.kpx_2280, w.vwave FROM k, (VALUES ('16'), ('17'), ('18'), ('19'), ('20')) w(vwave))
SELECT g.lfdn AS vlfdn, g.kpx_2280 AS vkpx_2280, g.vwave, u.* EXCLUDE (lfdn, kpx_2280, vwave)
FROM g LEFT JOIN u ON g.lfdn = u.lfdn AND g.kpx_2280 IS NOT DISTINCT FROM u.kpx_2280 AND g.vwave = u.vwave
