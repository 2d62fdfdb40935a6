WITH rows AS (
    SELECT 16 AS wave, lfdn, kp16_datetime AS dt, field_start AS fs, field_end AS fe FROM panel_wave16
    UNION ALL SELECT 17, lfdn, kp17_datetime, field_start, field_end FROM panel_wave17
    UNION ALL SELECT 18, lfdn, kp18_datetime, field_start, field_end FROM panel_wave18
    UNION ALL SELECT 19, lfdn, kp19_datetime, field_start, field_end FROM panel_wave19
    UNION ALL SELECT 20, lfdn, kp20_datetime, field_start, field_end FROM panel_wave20
),
d AS (
    SELECT wave, lfdn, try_strptime(substr(dt, 1, 10), '%Y-%m-%d')::DATE AS interview_day,
           try_strptime(substr(fs, 1, 10), '%Y-%m-%d')::DATE AS field_start,
           try_strptime(substr(fe, 1, 10), '%Y-%m-%d')::DATE AS field_end
    FROM rows
)
SELECT *, CAST(CASE WHEN interview_day < field_start THEN date_diff('day', field_start, interview_day)
                    ELSE date_diff('day', field_end, interview_day) END AS INTEGER) AS days_outside
FROM d WHERE interview_day IS NOT NULL AND (interview_day < field_start OR interview_day > field_end)
