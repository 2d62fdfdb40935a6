-- Answer rows of all waves with wave-independent names (v<stem>).
SELECT lfdn, kpx_2280, '16' AS vwave, COLUMNS('^kp16_(.*)$') AS 'v\1' FROM panel_wave16
UNION ALL BY NAME SELECT lfdn, kpx_2280, '17' AS vwave, COLUMNS('^kp17_(.*)$') AS 'v\1' FROM panel_wave17
UNION ALL BY NAME SELECT lfdn, kpx_2280, '18' AS vwave, COLUMNS('^kp18_(.*)$') AS 'v\1' FROM panel_wave18
UNION ALL BY NAME SELECT lfdn, kpx_2280, '19' AS vwave, COLUMNS('^kp19_(.*)$') AS 'v\1' FROM panel_wave19
UNION ALL BY NAME SELECT lfdn, kpx_2280, '20' AS vwave, COLUMNS('^kp20_(.*)$') AS 'v\1' FROM panel_wave20
