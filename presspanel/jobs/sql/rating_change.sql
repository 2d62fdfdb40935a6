WITH p AS (
    SELECT 17 AS wave, 'v650a' AS politician, b.kp16_650a AS x, a.kp17_650a AS y
    FROM panel_wave17 a JOIN panel_wave16 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 17 AS wave, 'v650b' AS politician, b.kp16_650b AS x, a.kp17_650b AS y
    FROM panel_wave17 a JOIN panel_wave16 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 17 AS wave, 'v650c' AS politician, b.kp16_650c AS x, a.kp17_650c AS y
    FROM panel_wave17 a JOIN panel_wave16 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 17 AS wave, 'v650d' AS politician, b.kp16_650d AS x, a.kp17_650d AS y
    FROM panel_wave17 a JOIN panel_wave16 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 17 AS wave, 'v650e' AS politician, b.kp16_650e AS x, a.kp17_650e AS y
    FROM panel_wave17 a JOIN panel_wave16 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 18 AS wave, 'v650a' AS politician, b.kp17_650a AS x, a.kp18_650a AS y
    FROM panel_wave18 a JOIN panel_wave17 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 18 AS wave, 'v650b' AS politician, b.kp17_650b AS x, a.kp18_650b AS y
    FROM panel_wave18 a JOIN panel_wave17 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 18 AS wave, 'v650c' AS politician, b.kp17_650c AS x, a.kp18_650c AS y
    FROM panel_wave18 a JOIN panel_wave17 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 18 AS wave, 'v650d' AS politician, b.kp17_650d AS x, a.kp18_650d AS y
    FROM panel_wave18 a JOIN panel_wave17 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 18 AS wave, 'v650e' AS politician, b.kp17_650e AS x, a.kp18_650e AS y
    FROM panel_wave18 a JOIN panel_wave17 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 19 AS wave, 'v650a' AS politician, b.kp18_650a AS x, a.kp19_650a AS y
    FROM panel_wave19 a JOIN panel_wave18 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 19 AS wave, 'v650b' AS politician, b.kp18_650b AS x, a.kp19_650b AS y
    FROM panel_wave19 a JOIN panel_wave18 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 19 AS wave, 'v650c' AS politician, b.kp18_650c AS x, a.kp19_650c AS y
    FROM panel_wave19 a JOIN panel_wave18 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 19 AS wave, 'v650d' AS politician, b.kp18_650d AS x, a.kp19_650d AS y
    FROM panel_wave19 a JOIN panel_wave18 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 19 AS wave, 'v650e' AS politician, b.kp18_650e AS x, a.kp19_650e AS y
    FROM panel_wave19 a JOIN panel_wave18 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 19 AS wave, 'v650f' AS politician, b.kp18_650f AS x, a.kp19_650f AS y
    FROM panel_wave19 a JOIN panel_wave18 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 20 AS wave, 'v650a' AS politician, b.kp19_650a AS x, a.kp20_650a AS y
    FROM panel_wave20 a JOIN panel_wave19 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 20 AS wave, 'v650b' AS politician, b.kp19_650b AS x, a.kp20_650b AS y
    FROM panel_wave20 a JOIN panel_wave19 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 20 AS wave, 'v650c' AS politician, b.kp19_650c AS x, a.kp20_650c AS y
    FROM panel_wave20 a JOIN panel_wave19 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 20 AS wave, 'v650d' AS politician, b.kp19_650d AS x, a.kp20_650d AS y
    FROM panel_wave20 a JOIN panel_wave19 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 20 AS wave, 'v650e' AS politician, b.kp19_650e AS x, a.kp20_650e AS y
    FROM panel_wave20 a JOIN panel_wave19 b ON a.lfdn = b.lfdn
    UNION ALL SELECT 20 AS wave, 'v650f' AS politician, b.kp19_650f AS x, a.kp20_650f AS y
    FROM panel_wave20 a JOIN panel_wave19 b ON a.lfdn = b.lfdn
)
SELECT politician, wave, count(*) AS n, avg(x) AS mean_before, avg(y) AS mean_after,
       count(*) FILTER (WHERE y > x) AS n_up, count(*) FILTER (WHERE y < x) AS n_down
FROM p WHERE x > 0 AND y > 0 GROUP BY politician, wave
