WITH r AS (
    SELECT lfdn, 16 AS wave, kpx_2280 AS s FROM panel_wave16
    UNION ALL SELECT lfdn, 17, kpx_2280 FROM panel_wave17
    UNION ALL SELECT lfdn, 18, kpx_2280 FROM panel_wave18
    UNION ALL SELECT lfdn, 19, kpx_2280 FROM panel_wave19
    UNION ALL SELECT lfdn, 20, kpx_2280 FROM panel_wave20
),
g AS (
    SELECT lfdn, list_sort(list_distinct(list(CAST(s AS DOUBLE)) FILTER (WHERE s >= 0))) AS sex_values,
           CAST(count(DISTINCT wave) AS INTEGER) AS n_waves
    FROM r GROUP BY lfdn
)
SELECT * FROM g WHERE len(sex_values) >= 2
