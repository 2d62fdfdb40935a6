WITH a AS ({articles})
SELECT file_name, art_no, 'date' AS field, date_line AS raw FROM a WHERE date_line IS NOT NULL AND date IS NULL
UNION ALL
SELECT file_name, art_no, 'load_date', raw_load_date FROM a WHERE raw_load_date IS NOT NULL AND load_date IS NULL
