WITH l AS (SELECT vlfdn, vkpx_2280, vwave, COLUMNS('650') FROM ({long}))
SELECT * FROM l UNPIVOT INCLUDE NULLS (popularity FOR politician IN (COLUMNS('650')))
