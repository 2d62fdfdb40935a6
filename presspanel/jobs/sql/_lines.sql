-- Tagged article lines of the read export files (the segmentation, stated per article).
WITH src AS (
    SELECT file_name, para_no, content_type, text,
           row_number() OVER (PARTITION BY file_name, para_no
                              ORDER BY text ASC NULLS LAST, content_type ASC NULLS LAST) AS pick
    FROM export_paragraphs
    WHERE ends_with(file_name, 'DOCX')
),
clean AS (
    SELECT file_name, para_no, content_type, text FROM src
    WHERE pick = 1 AND regexp_matches(text, '[^\s\x{0B}\x{85}\p{Z}]')
),
seg AS (
    SELECT *, CAST(sum(CASE WHEN text = 'End of Document' THEN 1 ELSE 0 END)
                   OVER (PARTITION BY file_name ORDER BY para_no ROWS UNBOUNDED PRECEDING)
              - CASE WHEN text = 'End of Document' THEN 1 ELSE 0 END AS BIGINT) AS art_no
    FROM clean
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, art_no ORDER BY para_no) AS r
    FROM seg WHERE text NOT IN ('End of Document', 'Link zum PDF-Dokument')
),
tagged AS (
    SELECT *, CASE WHEN r = 1 THEN 'title' WHEN r = 4 THEN 'meta' WHEN text = 'Body' THEN 'body'
                   WHEN text = 'Graphic' THEN 'graphic' WHEN text = 'Classification' THEN 'meta' END AS t0
    FROM kept
),
filled AS (
    SELECT *, last_value(t0 IGNORE NULLS) OVER (PARTITION BY file_name, art_no ORDER BY para_no
                                                ROWS UNBOUNDED PRECEDING) AS tx_type
    FROM tagged
),
bodied AS (
    SELECT *, bool_or(tx_type = 'body') OVER (PARTITION BY file_name, art_no) AS has_body FROM filled
),
remaining AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, art_no ORDER BY para_no) AS rr
    FROM bodied
    WHERE has_body AND text NOT IN ('Body', 'Graphic', 'Classification') AND tx_type <> 'graphic'
)
SELECT file_name, art_no,
       CAST(row_number() OVER (PARTITION BY file_name, art_no ORDER BY para_no) AS INTEGER) AS line_no,
       para_no, tx_type, text
FROM remaining WHERE rr <> 4
