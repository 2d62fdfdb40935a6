SELECT file_name, para_no, content_type, text FROM (
    SELECT file_name, para_no, content_type, text,
           row_number() OVER (PARTITION BY file_name, para_no
                              ORDER BY text ASC NULLS LAST, content_type ASC NULLS LAST) AS pick
    FROM export_paragraphs WHERE ends_with(file_name, 'DOCX')
) WHERE pick = 1 AND regexp_matches(text, '[^\s\x{0B}\x{85}\p{Z}]')
