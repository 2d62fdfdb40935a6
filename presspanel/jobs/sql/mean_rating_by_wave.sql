WITH u AS ({waves_long}),
m AS (UNPIVOT (SELECT vwave, COLUMNS('^v650')::DOUBLE FROM u) ON COLUMNS('^v650') INTO NAME politician VALUE popularity)
SELECT politician, CAST(vwave AS INTEGER) AS vwave, avg(popularity) AS popularity
FROM m WHERE popularity > 0 GROUP BY ALL
