WITH a AS ({articles})
SELECT CAST(length(raw_section) - length(replace(raw_section, ';', '')) AS INTEGER) AS k,
       CAST(count(*) AS BIGINT) AS n_articles,
       CASE WHEN raw_section IS NOT NULL THEN
           (length(raw_section) - length(replace(raw_section, ';', ''))) IN (1, 2, 3) END AS has_layout
FROM a WHERE has_section GROUP BY ALL
