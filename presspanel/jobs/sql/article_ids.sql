WITH src AS (
    SELECT file_name, para_no, text,
           row_number() OVER (PARTITION BY file_name, para_no
                              ORDER BY text ASC NULLS LAST, content_type ASC NULLS LAST) AS pick
    FROM export_paragraphs WHERE ends_with(file_name, 'DOCX')
),
clean AS (SELECT * FROM src WHERE pick = 1 AND regexp_matches(text, '[^\s\x{0B}\x{85}\p{Z}]')),
per_file AS (
    SELECT file_name,
           sum(CASE WHEN text = 'End of Document' THEN 1 ELSE 0 END) AS n_end,
           arg_max(text, para_no) AS last_text
    FROM clean GROUP BY file_name
),
segs AS (
    SELECT file_name, n_end + CASE WHEN last_text <> 'End of Document' THEN 1 ELSE 0 END AS n_seg FROM per_file
),
offs AS (
    SELECT file_name, n_seg,
           coalesce(sum(n_seg) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM segs
)
SELECT file_name, CAST(a.art_no AS BIGINT) AS art_no, CAST(off + a.art_no AS BIGINT) AS id
FROM offs, LATERAL (SELECT unnest(range(CAST(n_seg AS BIGINT))) AS art_no) a
