SELECT wave, min(s) AS start FROM (
    SELECT 16 AS wave, try_strptime(substr(field_start, 1, 10), '%Y-%m-%d')::DATE AS s FROM panel_wave16
    UNION ALL SELECT 17, try_strptime(substr(field_start, 1, 10), '%Y-%m-%d')::DATE FROM panel_wave17
    UNION ALL SELECT 18, try_strptime(substr(field_start, 1, 10), '%Y-%m-%d')::DATE FROM panel_wave18
    UNION ALL SELECT 19, try_strptime(substr(field_start, 1, 10), '%Y-%m-%d')::DATE FROM panel_wave19
    UNION ALL SELECT 20, try_strptime(substr(field_start, 1, 10), '%Y-%m-%d')::DATE FROM panel_wave20
) GROUP BY wave
