SELECT file_name, CAST(dense_rank() OVER (ORDER BY file_name) - 1 AS BIGINT) AS file_ord,
       CAST(count(DISTINCT para_no) AS BIGINT) AS n_paragraphs
FROM export_paragraphs WHERE ends_with(file_name, 'DOCX') GROUP BY file_name
