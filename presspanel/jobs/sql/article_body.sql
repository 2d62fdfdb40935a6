WITH lines AS ({lines})
SELECT file_name, art_no, string_agg(text, chr(10) ORDER BY line_no) AS text,
       CAST(count(*) AS INTEGER) AS n_paragraphs
FROM lines WHERE tx_type = 'body' AND text <> 'Original Gesamtseiten-PDF'
GROUP BY file_name, art_no
