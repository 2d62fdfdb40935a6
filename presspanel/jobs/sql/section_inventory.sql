WITH a AS ({articles}),
c AS (
    SELECT publication, section, subsection, page_section_prefix, CAST(count(*) AS BIGINT) AS subsec_n
    FROM a GROUP BY ALL
)
SELECT *, CAST(sum(subsec_n) OVER (PARTITION BY publication, section) AS BIGINT) AS sec_n FROM c
