WITH rows AS (
    SELECT 16 AS wave, kp16_datetime AS dt FROM panel_wave16
    UNION ALL SELECT 17, kp17_datetime FROM panel_wave17
    UNION ALL SELECT 18, kp18_datetime FROM panel_wave18
    UNION ALL SELECT 19, kp19_datetime FROM panel_wave19
    UNION ALL SELECT 20, kp20_datetime FROM panel_wave20
), s AS ({starts})
SELECT r.wave, CAST(date_diff('day', s.start, try_strptime(substr(r.dt, 1, 10), '%Y-%m-%d')::DATE) AS INTEGER) AS response_time,
       CAST(count(*) AS BIGINT) AS n
FROM rows r LEFT JOIN s ON r.wave = s.wave GROUP BY ALL
