-- Every answer of every wave as (wave, variable, v).
WITH w16 AS (SELECT 16 AS wave, COLUMNS(lambda c: (c LIKE 'kp16\_%' ESCAPE '\' AND c <> 'kp16_datetime') OR c = 'kpx_2280')::DOUBLE FROM panel_wave16),
u16 AS (SELECT * FROM w16 UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (wave))))),
w17 AS (SELECT 17 AS wave, COLUMNS(lambda c: (c LIKE 'kp17\_%' ESCAPE '\' AND c <> 'kp17_datetime') OR c = 'kpx_2280')::DOUBLE FROM panel_wave17),
u17 AS (SELECT * FROM w17 UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (wave))))),
w18 AS (SELECT 18 AS wave, COLUMNS(lambda c: (c LIKE 'kp18\_%' ESCAPE '\' AND c <> 'kp18_datetime') OR c = 'kpx_2280')::DOUBLE FROM panel_wave18),
u18 AS (SELECT * FROM w18 UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (wave))))),
w19 AS (SELECT 19 AS wave, COLUMNS(lambda c: (c LIKE 'kp19\_%' ESCAPE '\' AND c <> 'kp19_datetime') OR c = 'kpx_2280')::DOUBLE FROM panel_wave19),
u19 AS (SELECT * FROM w19 UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (wave))))),
w20 AS (SELECT 20 AS wave, COLUMNS(lambda c: (c LIKE 'kp20\_%' ESCAPE '\' AND c <> 'kp20_datetime') OR c = 'kpx_2280')::DOUBLE FROM panel_wave20),
u20 AS (SELECT * FROM w20 UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (wave))))),
cells AS (SELECT * FROM u16
    UNION ALL SELECT * FROM u17
    UNION ALL SELECT * FROM u18
    UNION ALL SELECT * FROM u19
    UNION ALL SELECT * FROM u20)
SELECT * FROM cells
